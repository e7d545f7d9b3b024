"""Deduplicate rows by key. Null keys compare equal, and ordering is ascending with nulls last."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from plumbline.functions import Sql
from plumbline.functions.aggregates import nulls_last
from plumbline.operators.frames import (
    Keys,
    with_columns,
    key_list,
    union_by_name,
    aggregate_by,
)
from plumbline.operators.joins import find_skewed_keys


def keep_first(rows: DataFrame, keys: Keys, order: Sequence[Sql]) -> DataFrame:
    """Return the first row for each key according to `order`.

    Spark also applies the row number limit before the shuffle, so each task emits one row per key.
    """
    return (
        with_columns(rows, _place=_row_number(keys, order))
        .filter("_place = 1")
        .drop("_place")
    )


def first_values(
    rows: DataFrame,
    keys: Keys,
    order: Sequence[Sql],
    columns: Sequence[str],
    **aggs: Sql,
) -> DataFrame:
    """Return the keys and `columns` of each key's first row, plus any `aggs` computed over all of its rows.

    Slower than `keep_first` on wide rows, but also works on streaming DataFrames because it is an aggregation.
    """
    keys = key_list(keys)
    value_columns = ", ".join(column for column in columns if column not in keys)
    first_df = aggregate_by(
        rows,
        keys,
        _first=f"min_by(struct({value_columns}), {nulls_last(*order)})",
        **aggs,
    )
    return first_df.select(*keys, "_first.*", *aggs)


def mark_repeats(
    rows: DataFrame,
    keys: Keys,
    order: Sequence[Sql],
    among: Sql,
    flag: str,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Add a `flag` column marking duplicates: rows that satisfy `among` but are not the first such row for their key.

    All rows are retained, which rules out an aggregation, and a window sends every row of a key to one task. Skewed
    keys are therefore detected first by counting key hashes in `key_source`, a cheaper DataFrame with the same
    keys. Only rows with skewed keys need a second shuffle.
    """
    keys = key_list(keys)
    is_skewed = find_skewed_keys(rows if key_source is None else key_source, keys)

    def flag_in_one_stage(df: DataFrame) -> DataFrame:
        return with_columns(
            df,
            **{flag: f"_competes AND {_row_number([*keys, '_competes'], order)} > 1"},
        )

    tagged_df = with_columns(rows, _competes=f"coalesce({among}, false)")
    if not is_skewed:
        return flag_in_one_stage(tagged_df).drop("_competes")
    skewed_df = _dedupe_in_two_stages(tagged_df.filter(is_skewed), keys, order, flag)
    return union_by_name(
        [flag_in_one_stage(tagged_df.filter(f"NOT {is_skewed}")), skewed_df]
    ).drop("_competes")


def _dedupe_in_two_stages(
    rows: DataFrame, keys: list[str], order: Sequence[Sql], flag: str
) -> DataFrame:
    """Flag duplicates by ranking rows per key and input partition, then ranking each partition's first rows per key."""
    tagged_df = with_columns(rows, _slice="spark_partition_id()")
    ranked_df = with_columns(
        tagged_df,
        _won_heat=f"_competes AND {_row_number([*keys, '_competes', '_slice'], order)} = 1",
    )
    is_global_first = (
        f"_won_heat AND {_row_number([*keys, 'if(_won_heat, -1, _slice)'], order)} = 1"
    )
    return with_columns(
        ranked_df, **{flag: f"_competes AND NOT ({is_global_first})"}
    ).drop("_slice", "_won_heat")


def _row_number(keys: Keys, order: Sequence[Sql]) -> Sql:
    """Build a per-key row number. IDs often share a prefix, so the key hash comes first to speed up comparisons."""
    key = ", ".join(key_list(keys))
    order_by = ", ".join(f"{expr} NULLS LAST" for expr in order)
    return (
        f"row_number() OVER (PARTITION BY xxhash64({key}), {key} ORDER BY {order_by})"
    )
