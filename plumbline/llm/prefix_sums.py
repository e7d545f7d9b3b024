"""Distributed prefix sums over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.operators.frames import select_columns, with_columns, aggregate_by
from plumbline.sources.scratch import Scratch


def add_prefix_sums(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    scratch: Scratch,
    **columns: str,
) -> DataFrame:
    """Add an exclusive prefix sum within each group for every `output_name=input_column` in `columns`.

    `order_by` must be unique within a group. Rows are range-partitioned, so a large group spans many partitions, each
    of which sums its own rows. Only one group can cross each partition boundary, so there are fewer carry offsets than
    partitions and they can be broadcast. Boundaries come from sampling, so the partitioned rows are materialized first.
    """
    partitioned = df.repartitionByRange(*group_by, *order_by)
    materialized = scratch.store(
        with_columns(
            partitioned,
            _range="spark_partition_id()",
            _group=f"struct({', '.join(['0', *group_by])})",
        )
    )
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

    totals = aggregate_by(
        materialized,
        ["_group", "_range"],
        **{name: f"sum({column})" for name, column in columns.items()},
    )
    carry_window = f"OVER (PARTITION BY _group ORDER BY _range {frame})"
    carry_exprs = {f"_carry_{name}": f"sum({name}) {carry_window}" for name in columns}
    carries = select_columns(
        totals,
        "_group",
        "_range",
        _crosses=f"count(*) {carry_window} > 0",
        **carry_exprs,
    ).filter("_crosses")

    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    joined = materialized.repartitionById(num_partitions, "_range").join(
        F.broadcast(carries), ["_group", "_range"], "left"
    )
    local_window = (
        f"OVER (PARTITION BY _range, _group ORDER BY {', '.join(order_by)} {frame})"
    )
    sums = {
        name: f"coalesce(_carry_{name}, 0) + coalesce(sum({columns[name]}) {local_window}, 0)"
        for name in columns
    }
    return select_columns(joined, *df.columns, **sums)
