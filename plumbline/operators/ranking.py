"""Global row numbering and ranking without the single-task bottleneck of an unpartitioned window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions import Sql
from plumbline.functions.aggregates import value_if
from plumbline.operators.frames import with_columns, aggregate_by
from plumbline.operators.joins import lookup
from plumbline.session import checkpoint_dataframe


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str | Column], output_column: str
) -> DataFrame:
    """Prepend a bigint `output_column` of consecutive row numbers, starting at 1 and sorted by `order_by`.

    Rows are range-partitioned, sorted and counted per partition; only one count per partition is collected. Range
    bounds are sampled, so the sorted rows are checkpointed before anything is derived from their partitioning.
    """
    sorted_df = checkpoint_dataframe(
        with_columns(
            df.orderBy(*order_by),
            _range="spark_partition_id()",
            _serial="monotonically_increasing_id()",
        )
    )
    partition_stats = sorted(
        aggregate_by(
            sorted_df, "_range", size="count(*)", first_serial="min(_serial)"
        ).collect()
    )
    offsets = [0] * (partition_stats[-1]["_range"] + 1 if partition_stats else 1)
    next_row_number = 1
    for partition_id, row_count, first_id in partition_stats:
        offsets[partition_id] = next_row_number - first_id
        next_row_number += row_count
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    return sorted_df.selectExpr(
        f"_serial + {offset_expr} AS {output_column}", *df.columns
    )


def rank_descending(
    df: DataFrame,
    value_column: str,
    condition: Sql,
    unique_key: str,
    output_column: str,
) -> DataFrame:
    """Add `output_column` with the rank by `value_column` (descending, nulls last) of rows matching `condition`.

    Ties share a rank and leave a gap; non-matching rows get null. Rows are numbered with `unique_key` as a
    tie-breaker, which spreads even heavily skewed values across tasks. The rank is the minimum row number per value.
    """
    keyed_df = with_columns(df, _tie=f"if({condition}, struct({value_column}), NULL)")
    numbered_df = add_row_numbers(
        keyed_df, [F.desc_nulls_last("_tie"), unique_key], "_position"
    )
    ranks_df = aggregate_by(
        numbered_df.filter("_tie IS NOT NULL"),
        "_tie",
        **{output_column: "min(_position)"},
    )
    return lookup(numbered_df, ranks_df, "_tie").select(*df.columns, output_column)


def add_share_of_total(
    df: DataFrame, value: Sql, condition: Sql, output_column: str
) -> DataFrame:
    """Add `output_column` with `value` divided by its total over rows matching `condition`. Other rows get null."""
    filtered_value = value_if(value, condition)
    grand_total = aggregate_by(df, whole=f"double(sum({filtered_value}))").scalar()
    return df.withColumn(
        output_column, F.try_divide(F.expr(f"double({filtered_value})"), grand_total)
    )
