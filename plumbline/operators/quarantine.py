"""Parse and validate raw rows, quarantining invalid ones so that no row is silently dropped."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from plumbline.functions import Sql
from plumbline.functions.labels import case_label, quoted
from plumbline.operators.dedupe import keep_first, mark_repeats
from plumbline.operators.frames import (
    select_columns,
    with_columns,
    union_by_name,
    filter_without_pushdown,
)
from plumbline.operators.joins import (
    flag_matched_keys,
    flag_matched_keys_without_shuffle,
    split_unique_and_duplicates,
)

LEDGER_COLUMNS = (
    "source_table",
    "source_key",
    "reject_reason",
    "raw_row_json",
    "rejected_at",
)
IS_ACCEPTED = "reject_reason IS NULL"
IS_REJECTED = "reject_reason IS NOT NULL"


@dataclass(frozen=True)
class RejectRule:
    """Rejects rows where `condition` is true. It can reference typed columns, and raw columns as `raw_<name>`."""

    reason: str
    condition: Sql


@dataclass(frozen=True)
class ForeignKeyRule:
    """Rejects rows whose `column` has no matching key in `parent`. Nulls pass only if `optional` is set.

    `to_master` marks the parent as a relatively small master table, where many rows may reference the same key.
    `may_crowd` marks a possibly skewed foreign key to a large parent, so key frequencies are counted first
    (batch input only).
    """

    reason: str
    column: str
    parent: str
    optional: bool = False
    to_master: bool = False
    may_crowd: bool = False


@dataclass(frozen=True)
class DeduplicationRule:
    """Rejects all but one of the otherwise valid rows that share the same `keys`."""

    reason: str
    keys: tuple[str, ...]


@dataclass(frozen=True)
class ValidationSpec:
    """Parsing and validation rules for one table.

    `columns` are SQL expressions over `raw_columns`, each referenced as `raw_<name>`; the first is the row ID.
    `helpers` are additional expressions for rules and deduplication keys. The first matching rule sets the
    reject reason, and duplicates are checked last.
    """

    table: str
    raw_columns: tuple[str, ...]
    columns: Mapping[str, Sql]
    rules: tuple[RejectRule | ForeignKeyRule, ...] = ()
    duplicates: DeduplicationRule | None = None
    helpers: Mapping[str, Sql] = field(default_factory=dict)

    @property
    def id_column(self) -> str:
        return next(iter(self.columns))

    @property
    def links(self) -> list[ForeignKeyRule]:
        return [rule for rule in self.rules if isinstance(rule, ForeignKeyRule)]

    @property
    def precedence(self) -> list[str]:
        """Deduplication sort order: lowest ID, then raw values, so the result never depends on row order."""
        return [self.id_column, *(f"raw_{name}" for name in self.raw_columns)]


def parse_columns(raw: DataFrame, spec: ValidationSpec) -> DataFrame:
    """Add the typed and helper columns, keeping the raw values as `raw_<name>`."""
    prefixed_df = raw.toDF(
        *(f"raw_{name}" if name in spec.raw_columns else name for name in raw.columns)
    )
    return select_columns(prefixed_df, "*", **spec.columns, **spec.helpers)


def validate_rows(
    raw: DataFrame, spec: ValidationSpec, parent_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Parse batch or streaming rows and add `reject_reason`, keeping raw values. Does not check for duplicates.

    `parent_keys` maps each parent to a DataFrame whose first column is its key. An omitted parent cannot be
    checked, so any non-null foreign key to it passes. Extra columns of a parent or of `raw` are passed through.
    """
    df = parse_columns(raw, spec)
    key_source = None if raw.isStreaming else df
    reject_cases = []
    flag_columns = []
    for rule in spec.rules:
        if isinstance(rule, RejectRule):
            reject_cases.append((rule.condition, rule.reason))
            continue
        match_column = rule.column
        if rule.parent in parent_keys:
            match_column = f"_known_{rule.column}"
            df = _flag_foreign_key_match(
                df, rule, parent_keys[rule.parent], match_column, key_source
            )
            flag_columns.append(match_column)
        rule_applies = f"{rule.column} IS NOT NULL" if rule.optional else "true"
        reject_cases.append((f"{rule_applies} AND {match_column} IS NULL", rule.reason))
    return with_columns(df, reject_reason=case_label(*reject_cases)).drop(*flag_columns)


def _flag_foreign_key_match(
    rows: DataFrame,
    rule: ForeignKeyRule,
    parents: DataFrame,
    flag_column: str,
    key_source: DataFrame | None,
) -> DataFrame:
    if key_source is None or not (rule.to_master or rule.may_crowd):
        return flag_matched_keys(
            rows, rule.column, parents, flag_column, rule.to_master
        )
    flagged_df = flag_matched_keys_without_shuffle(
        rows, rule.column, parents, flag_column, key_source
    )
    return (
        flag_matched_keys(
            rows, rule.column, parents, flag_column, rule.to_master, key_source
        )
        if flagged_df is None
        else flagged_df
    )


def get_accepted_rows(
    validated_df: DataFrame, spec: ValidationSpec, raw: DataFrame
) -> DataFrame:
    """Return the valid, deduplicated rows of `raw`. For large tables, only duplicate keys are shuffled and sorted."""
    if spec.duplicates is None:
        return (
            filter_without_pushdown(validated_df, IS_ACCEPTED)
            if spec.rules
            else validated_df
        )
    keys = spec.duplicates.keys
    if not (
        splits := split_unique_and_duplicates(
            validated_df, keys, parse_columns(raw, spec)
        )
    ):
        return _reparse_columns(
            keep_first(validated_df.filter(IS_ACCEPTED), keys, spec.precedence), spec
        )
    unique_df, duplicates_df = splits
    # Sort invalid duplicates last. A filter would be pushed down below the split and parse every row again.
    deduplicated_df = _reparse_columns(
        keep_first(duplicates_df, keys, [f"({IS_REJECTED})", *spec.precedence]), spec
    )
    return union_by_name(
        [
            deduplicated_df.filter(IS_ACCEPTED),
            filter_without_pushdown(unique_df, IS_ACCEPTED),
        ]
    )


def reject_duplicates(
    validated_df: DataFrame, spec: ValidationSpec, raw: DataFrame
) -> DataFrame:
    """Return all validated rows of `raw`, setting the duplicate reason on valid rows that `get_accepted_rows` drops."""
    if spec.duplicates is None:
        return validated_df
    keys = spec.duplicates.keys
    key_source = parse_columns(raw, spec)
    reason_expr = f"if(_repeat, {quoted(spec.duplicates.reason)}, reject_reason)"

    def set_duplicate_reason(df: DataFrame, key_source_df: DataFrame) -> DataFrame:
        flagged_df = mark_repeats(
            df, keys, spec.precedence, IS_ACCEPTED, "_repeat", key_source_df
        )
        return _reparse_columns(
            with_columns(flagged_df, reject_reason=reason_expr).drop("_repeat"), spec
        )

    if not (splits := split_unique_and_duplicates(validated_df, keys, key_source)):
        return set_duplicate_reason(validated_df, key_source)
    unique_df, duplicates_df = splits
    return union_by_name(
        [set_duplicate_reason(duplicates_df, duplicates_df), unique_df]
    )


def _reparse_columns(rows: DataFrame, spec: ValidationSpec) -> DataFrame:
    """Recompute the typed columns so that only the raw values, which are needed as tie-breakers, are shuffled."""
    return select_columns(rows, f"* EXCEPT ({', '.join(spec.columns)})", **spec.columns)


def with_ledger_columns(
    validated_df: DataFrame, spec: ValidationSpec, rejected_at: Sql
) -> DataFrame:
    """Add the reject ledger columns. For accepted rows they are null and are not evaluated."""
    raw_fields = ", ".join(f"raw_{name} AS {name}" for name in spec.raw_columns)
    ledger_exprs = {
        "source_table": quoted(spec.table),
        "source_key": spec.id_column,
        "raw_row_json": f"to_json(struct({raw_fields}), map('ignoreNullFields', 'false'))",
        "rejected_at": rejected_at,
    }
    return with_columns(
        validated_df,
        **{
            name: f"if({IS_REJECTED}, {expr}, NULL)"
            for name, expr in ledger_exprs.items()
        },
    )


def build_ledger_rows(
    validated_df: DataFrame, spec: ValidationSpec, rejected_at: Sql
) -> DataFrame:
    """Return one ledger entry per rejected row: source table, ID, reason, full raw row as JSON, and timestamp."""
    return with_ledger_columns(
        validated_df.filter(IS_REJECTED), spec, rejected_at
    ).select(*LEDGER_COLUMNS)


def raw_rows(ledger: DataFrame, spec: ValidationSpec, *extra_columns: Sql) -> DataFrame:
    """Reconstruct the original raw rows from ledger entries, followed by `extra_columns` from the ledger."""
    schema = ", ".join(f"{name} string" for name in spec.raw_columns)
    return ledger.selectExpr(
        f"inline(array(from_json(raw_row_json, '{schema}')))", *extra_columns
    )
