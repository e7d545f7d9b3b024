"""A mergeable quantile sketch stored as DataFrame rows: counts in buckets whose bounds grow geometrically.

Implements DDSketch (Masson, Rim and Lee, VLDB 2019). Quantiles have a relative error of at most `RELATIVE_ERROR`.
Sketches merge by adding counts, so the result is independent of partitioning and row order. Sketch size is
bounded by the range of the values, regardless of the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from plumbline.functions import Sql
from plumbline.operators.frames import select_columns, with_columns, aggregate_by

RELATIVE_ERROR = 0.005
# Smaller values, including zero, share one bucket.
MIN_VALUE = 1e-6
_GROWTH = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Build one sketch of the non-negative `column` per key, as rows of the keys, `bucket` and `weight`. Skips nulls."""
    bucket = f"int(ceil(log({_GROWTH}D, greatest({column}, {MIN_VALUE}D))))"
    bucketed = select_columns(df.filter(f"{column} IS NOT NULL"), *keys, bucket=bucket)
    return aggregate_by(bucketed, [*keys, "bucket"], weight="count(*)")


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll sketches up to coarser groups. The result is identical to building them from the original rows."""
    return aggregate_by(sketches, [*keys, "bucket"], weight="sum(weight)")


def quantiles(
    sketches: DataFrame, keys: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return one row per key with `weight` (the number of values) and each named quantile."""
    estimates = {
        name: _bucket_value(_quantile_bucket(p)) for name, p in probabilities.items()
    }
    return aggregate_by(
        _with_cumulative_weights(sketches, keys),
        keys,
        weight="sum(weight)",
        **estimates,
    )


def with_quantiles(
    sketches: DataFrame, keys: Sequence[str], **probabilities: float
) -> DataFrame:
    """Add each bucket's `value`, along with its sketch's `total` weight and each named quantile."""
    partition_by = f"PARTITION BY {', '.join(keys)}"
    estimates = {
        name: _bucket_value(f"{_quantile_bucket(p)} OVER ({partition_by})")
        for name, p in probabilities.items()
    }
    return select_columns(
        _with_cumulative_weights(sketches, keys),
        *sketches.columns,
        value=_bucket_value("bucket"),
        total="whole",
        **estimates,
    )


def _with_cumulative_weights(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    partition_by = f"PARTITION BY {', '.join(keys)}"
    cumulative_weight = f"sum(weight) OVER ({partition_by} ORDER BY bucket)"
    return with_columns(
        sketches, reached=cumulative_weight, whole=f"sum(weight) OVER ({partition_by})"
    )


def _quantile_bucket(probability: float) -> Sql:
    return f"min(if(reached >= {probability}D * whole, bucket, NULL))"


def _bucket_value(bucket: Sql) -> Sql:
    return f"2 * pow({_GROWTH}D, {bucket}) / {_GROWTH + 1}D"
