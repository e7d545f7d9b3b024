"""Building blocks for data quality checks.

A check sums the violations of its terms, each term is evaluated from measures, and a measure is one aggregate over
a warehouse view. Measures are value objects, so the runner can group them by view and scan each view once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame

from plumbline.functions import Sql
from plumbline.functions.aggregates import value_if
from plumbline.operators.frames import select_columns, aggregate_by
from plumbline.operators.joins import flag_matched_keys

Number = int | Decimal | float

CENT = Decimal("0.01")
FLOAT_TOLERANCE = 1e-14


@dataclass(frozen=True)
class View:
    """An unmodified table, or the result of `shape(*tables, *options)`. The first table is the one being checked.

    A transformed view has a `copies` column with the number of source rows that each of its rows represents.
    """

    tables: tuple[str, ...]
    shape: Callable[..., DataFrame] | None = None
    options: tuple = ()

    def frame(self, dfs: Mapping[str, DataFrame]) -> DataFrame:
        input_dfs = [dfs[name] for name in self.tables]
        return self.shape(*input_dfs, *self.options) if self.shape else input_dfs[0]

    def rows(self, where: Sql | None = None) -> Measure:
        """Return a measure that counts the checked table's rows, optionally filtered by `where`."""
        return Measure(self, f"sum({value_if('copies' if self.shape else '1', where)})")


@dataclass(frozen=True)
class Measure:
    """An aggregate over a view. A null result, such as from an empty view, is treated as 0."""

    view: View
    aggregate: Sql

    def __neg__(self) -> Measure:
        return Measure(self.view, f"-({self.aggregate})")


@dataclass(frozen=True)
class EvaluationContext:
    """Inputs for evaluating terms: computed measure values, and DataFrames for schema checks."""

    values: Mapping[Measure, Number]
    frames: Mapping[str, DataFrame]

    def total(self, measures: tuple[Measure, ...]) -> Number:
        values = [self.values[measure] for measure in measures]
        return (
            math.fsum(values)
            if any(isinstance(value, float) for value in values)
            else sum(values)
        )


@dataclass(frozen=True)
class ViolationCount:
    """A term whose violation count is the value of a measure."""

    measure: Measure

    @property
    def tables(self) -> tuple[str, ...]:
        return self.measure.view.tables

    @property
    def measures(self) -> tuple[Measure, ...]:
        return (self.measure, self.measure.view.rows())

    def violations(self, context: EvaluationContext) -> int:
        return int(context.values[self.measure])


@dataclass(frozen=True)
class Reconciliation:
    """A term that reports one violation if the source and target totals differ by a cent or more."""

    source: tuple[Measure, ...]
    target: tuple[Measure, ...]

    @property
    def tables(self) -> tuple[str, ...]:
        return tuple(name for measure in self.measures for name in measure.view.tables)

    @property
    def measures(self) -> tuple[Measure, ...]:
        return (*self.source, *self.target)

    def violations(self, context: EvaluationContext) -> int:
        source = context.total(self.source)
        target = context.total(self.target)
        if float in (type(source), type(target)) and math.isclose(
            source, target, rel_tol=FLOAT_TOLERANCE
        ):
            return 0
        return int(abs(Decimal(str(source)) - Decimal(str(target))) >= CENT)


@dataclass(frozen=True)
class ForbiddenColumns:
    """A term that reports one violation per forbidden column in the table. Only the schema is read."""

    table: str
    columns: tuple[str, ...]
    measures = ()

    @property
    def tables(self) -> tuple[str, ...]:
        return (self.table,)

    def violations(self, context: EvaluationContext) -> int:
        return sum(
            column.lower() in self.columns
            for column in context.frames[self.table].columns
        )


Term = ViolationCount | Reconciliation | ForbiddenColumns


def measure(table: str, aggregate: Sql = "count(*)") -> Measure:
    """Create a measure over a whole table, defaulting to its row count."""
    return Measure(View((table,)), aggregate)


def count_rows_where(table: str, condition: Sql) -> ViolationCount:
    """Count each row that matches the condition as a violation."""
    return ViolationCount(View((table,)).rows(condition))


def expect_aggregate(table: str, aggregate_condition: Sql) -> ViolationCount:
    """Report one violation unless the aggregate condition is true for the table."""
    return ViolationCount(measure(table, f"if({aggregate_condition}, 0, 1)"))


def expect_equal(
    source: Measure | tuple[Measure, ...], target: Measure | tuple[Measure, ...]
) -> Reconciliation:
    """Expect two measures, or sums of measures, to be equal."""
    return Reconciliation(
        *(side if isinstance(side, tuple) else (side,) for side in (source, target))
    )


def _count_by_key(rows: DataFrame, *key: str) -> DataFrame:
    return aggregate_by(rows, key, copies="count(*)")


def count_unique_key_violations(table: str, *key: str) -> ViolationCount:
    """Count rows that repeat a key or have a null key column (total rows minus distinct non-null keys)."""
    key_not_null = " AND ".join(f"{column} IS NOT NULL" for column in key)
    return ViolationCount(
        Measure(
            View((table,), _count_by_key, key), f"sum(copies - int({key_not_null}))"
        )
    )


def count_duplicate_keys(table: str, *key: str) -> ViolationCount:
    """Count the keys that occur more than once."""
    return ViolationCount(
        Measure(View((table,), _count_by_key, key), "count_if(copies > 1)")
    )


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key from `column` to the parent table's `parent_column`, which defaults to the same name.

    `read` normalizes both sides before they are compared, which is required for raw tables.
    """

    column: str
    parent: str
    parent_column: str | None = None
    optional: bool = False
    read: Callable[[Sql], Sql] = str

    @property
    def is_broken(self) -> Sql:
        is_unmatched = f"known_{self.column} IS NULL"
        return (
            f"({is_unmatched} AND {self.column} IS NOT NULL)"
            if self.optional
            else is_unmatched
        )


def _resolve_foreign_keys(
    rows: DataFrame, *parents_then_links: DataFrame | tuple[ForeignKey, ...]
) -> DataFrame:
    *parent_dfs, foreign_keys = parents_then_links
    lookups = list(zip(parent_dfs, foreign_keys, strict=True))
    if len(foreign_keys) > 1:
        # Grouping by every key barely reduces the row count. For keys with no orphans, track only nullness.
        lookups = [
            (parent_df, fk)
            for parent_df, fk in lookups
            if _has_orphans(rows, parent_df, fk)
        ]
    key_exprs = {
        fk.column: f"nvl2({fk.read(fk.column)}, true, NULL)" for fk in foreign_keys
    }
    key_exprs |= {fk.column: fk.read(fk.column) for _, fk in lookups}
    key_counts_df = _count_by_key(select_columns(rows, **key_exprs), *key_exprs)
    for parent_df, fk in lookups:
        parent_keys_df = select_columns(
            parent_df, parent_key=fk.read(fk.parent_column or fk.column)
        )
        key_counts_df = flag_matched_keys(
            key_counts_df, fk.column, parent_keys_df, f"known_{fk.column}"
        )
    valid_columns = key_exprs.keys() - {fk.column for _, fk in lookups}
    return select_columns(
        key_counts_df,
        "*",
        **{f"known_{column}": column for column in sorted(valid_columns)},
    )


def _has_orphans(
    rows: DataFrame, parent_df: DataFrame, foreign_key: ForeignKey
) -> bool:
    return (
        _resolve_foreign_keys(rows, parent_df, (foreign_key,))
        .filter(foreign_key.is_broken)
        .count()
        > 0
    )


def build_foreign_key_view(table: str, *foreign_keys: ForeignKey) -> View:
    """Build a view of the table's distinct foreign key combinations, each looked up once in the parent tables."""
    return View(
        (table, *(fk.parent for fk in foreign_keys)),
        _resolve_foreign_keys,
        (foreign_keys,),
    )


def count_orphans(view: View, *foreign_keys: ForeignKey) -> ViolationCount:
    """Count rows that violate any given foreign key (default: all) in a view from `build_foreign_key_view`."""
    return ViolationCount(
        view.rows(" OR ".join(fk.is_broken for fk in foreign_keys or view.options[0]))
    )
