"""Money and ratio arithmetic. Rounding and threshold comparisons use exact decimals.

Multiplying two very large amounts can overflow the 38-digit decimal precision. One mistyped row must not fail a
refresh, so every metric that multiplies amounts uses `with_double_fallback`, which re-evaluates the formula on
doubles after an overflow. Each build lists the potentially affected jobs in `ops.outsized_jobs`.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal
from functools import reduce

from plumbline.functions import Sql

# Metrics computed from dollar amounts below this threshold never overflow a decimal.
EXACT_BELOW = 10**14


def to_wide_decimal(value: Sql, scale: int = 2) -> Sql:
    """Cast `value` to `decimal(38, scale)`, the maximum-precision type used for all totals."""
    return f"cast({value} AS decimal(38,{scale}))"


def safe_divide(numerator: Sql, divisor: Sql) -> Sql:
    """Return the quotient as a double, or null if the divisor is zero."""
    return f"try_divide(double({numerator}), double({divisor}))"


def with_double_fallback(formula: Callable[..., Sql], *amounts: Sql) -> Sql:
    """Evaluate `formula` on the exact amounts, falling back to doubles on decimal overflow."""
    return f"coalesce({formula(*amounts)}, {formula(*(f'double({value})' for value in amounts))})"


def exact_product(*factors: Sql | Decimal | int) -> Sql:
    """Return the exact product, or null on overflow."""
    return reduce(lambda acc, factor: f"try_multiply({acc}, {factor})", factors)


def exact_difference(left: Sql, right: Sql) -> Sql:
    """Return the exact difference `left - right`, or null on overflow."""
    return f"try_subtract({left}, {right})"


def rounded_ratio(numerator: Sql, divisor: Sql, places: int) -> Sql:
    """Return the decimal quotient of two exact numbers, rounded half away from zero, or null if the divisor is zero.

    Spark rounds wide decimal quotients to six places, so double rounding could turn 0.00499999 into 0.01. Rounding
    depends only on the first dropped digit, so the quotient is first truncated exactly to `places + 1` places.
    """
    if not 0 <= places <= 5:
        raise ValueError("a quotient can be rounded exactly to between 0 and 5 places")
    factor = f"{10 ** (places + 1)}BD"
    scaled = exact_product(numerator, factor)
    return f"round(try_divide({scaled} - try_mod({scaled}, {divisor}), {exact_product(divisor, factor)}), {places})"


def compare_ratio(
    numerator: Sql, divisor: Sql, operator: str, threshold: Decimal | int | Sql
) -> Sql:
    """Evaluate `numerator / divisor <operator> threshold` without dividing; null if the divisor is zero."""
    return f"(sign({exact_difference(numerator, exact_product(threshold, divisor))}) * nullif(sign({divisor}), 0) {operator} 0)"


def s_curve_weight(step: Sql, num_steps: Sql) -> Sql:
    """Evaluate the S-curve 3u^2 - 2u^3 at u = step / num_steps, scaled by num_steps^3 to keep it an integer."""
    return f"({step} * {step} * (3 * {num_steps} - 2 * {step}))"
