"""Conditional aggregates. All support map-side partial aggregation, so skewed keys add no extra cost."""

from __future__ import annotations

from plumbline.functions import Sql
from plumbline.functions.numeric import to_wide_decimal, safe_divide, rounded_ratio


def value_if(value: Sql, condition: Sql | None) -> Sql:
    """Return `value` if the condition is true or None, otherwise null, which aggregates ignore."""
    return value if condition is None else f"if({condition}, {value}, NULL)"


def total(value: Sql, condition: Sql | None = None, scale: int = 2) -> Sql:
    """Return the exact sum, or null if there are no values."""
    return to_wide_decimal(f"sum({value_if(value, condition)})", scale)


def sum_or_zero(value: Sql, condition: Sql | None = None, scale: int = 2) -> Sql:
    """Return the exact sum, or 0 if there are no values."""
    return to_wide_decimal(f"coalesce(sum({value_if(value, condition)}), 0)", scale)


def deterministic_sum(value: Sql, condition: Sql | None = None) -> Sql:
    """Sum doubles as decimals so that the result does not depend on partitioning.

    One decimal type cannot hold both tiny fractions and huge amounts, so multiples of 2 ** 40 are summed separately.
    """
    filtered = f"double({value_if(value, condition)})"
    unit = f"{2**40}D"
    multiples = (
        f"sum(cast(({filtered} - {filtered} % {unit}) / {unit} AS decimal(38,0)))"
    )
    return f"(double({multiples}) * {unit} + double(sum(cast({filtered} % {unit} AS decimal(38,14)))))"


def rounded_mean(value: Sql, places: int, condition: Sql | None = None) -> Sql:
    """Return the mean of integers as a double, rounded half away from zero, or null if there are no values."""
    filtered = value_if(value, condition)
    return f"double({rounded_ratio(f'sum({filtered})', f'count({filtered})', places)})"


def count_ratio(numerator_condition: Sql, divisor_condition: Sql) -> Sql:
    """Return the ratio of the row counts matching each condition, or null if no rows match `divisor_condition`."""
    return safe_divide(
        f"count_if({numerator_condition})", f"count_if({divisor_condition})"
    )


def nulls_last(*values: Sql) -> Sql:
    """Build a struct sort key that orders the values ascending with nulls last, for use in `min` and `min_by`."""
    fields = (
        f"isnull({value}) AS missing_{index}, {value} AS value_{index}"
        for index, value in enumerate(values)
    )
    return f"struct({', '.join(fields)})"
