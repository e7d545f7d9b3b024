"""String literals, CASE expressions and display formatting."""

from __future__ import annotations

from collections.abc import Iterable

from plumbline.functions import Sql


def quoted(text: str) -> Sql:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_in(value: Sql, labels: Iterable[str]) -> Sql:
    """Check whether `value` is in `labels`; null if `value` is null."""
    return f"({value} IN ({', '.join(map(quoted, labels))}))"


def any_null(*values: Sql) -> Sql:
    """Check whether any of the values is null."""
    return "(" + " OR ".join(f"{value} IS NULL" for value in values) + ")"


def case_when(*branches: tuple[Sql, Sql], otherwise: Sql = "NULL") -> Sql:
    """Build a CASE expression from ordered (condition, value) pairs. Null conditions are treated as false."""
    if not branches:
        return otherwise
    when_clauses = " ".join(
        f"WHEN {condition} THEN {value}" for condition, value in branches
    )
    return f"CASE {when_clauses} ELSE {otherwise} END"


def case_label(*branches: tuple[Sql, str], otherwise: str | None = None) -> Sql:
    """Build a CASE expression that returns the label of the first matching (condition, label) pair."""
    fallback = "string(NULL)" if otherwise is None else quoted(otherwise)
    return case_when(
        *((condition, quoted(label)) for condition, label in branches),
        otherwise=fallback,
    )


def label_position(value: Sql, labels: Iterable[str]) -> Sql:
    """Return the 1-based index of `value` in `labels`, or null if it is not found."""
    return f"int(nullif(array_position(array({', '.join(map(quoted, labels))}), {value}), 0))"


def format_money(amount: Sql) -> Sql:
    """Format a dollar amount compactly, e.g. '$1.2M', '-$35K', '$870'. The unit is chosen before rounding."""
    # Cents cannot affect rounding to thousands, and dropping them keeps the divisions exact.
    dollars = f"floor(abs({amount}))"
    abbreviated = case_when(
        (f"{dollars} >= 1000000", f"concat(round({dollars} / 1000000.0, 1), 'M')"),
        (f"{dollars} >= 1000", f"concat(round({dollars} / 1000.0), 'K')"),
        otherwise=f"string(bigint(round(abs({amount}))))",
    )
    return f"concat(if({amount} < 0, '-$', '$'), {abbreviated})"


def format_percent(ratio: Sql, places: int = 0) -> Sql:
    """Format a ratio as a percentage such as '12.5%', preserving nulls."""
    return f"concat(format_number(100 * {ratio}, {places}), '%')"


def sentence(template: str, *values: Sql) -> Sql:
    """Substitute the values into the template's %s placeholders, rendering nulls as 'n/a'."""
    format_args = (f"coalesce(string({value}), 'n/a')" for value in values)
    return f"format_string({', '.join([quoted(template), *format_args])})"
