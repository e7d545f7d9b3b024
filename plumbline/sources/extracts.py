"""Sorted JSON Lines extracts for tools outside Spark."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, StructField

from plumbline.functions import Sql
from plumbline.operators.frames import select_columns

DECIMAL_PLACES = 4
FLOAT_PLACES = 6
_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def write_extract(
    df: DataFrame, path: str, order_by: Sequence[str] = (), compressed: bool = False
) -> None:
    """Write `df` as JSON Lines, keeping null fields. Rows are globally sorted across part files in filename order.

    `order_by` lists the leading sort columns, with a '-' prefix for descending. The remaining columns break ties,
    which makes the order deterministic and lets range partitioning split a skewed leading key. If `compressed`
    is True, the part files are gzipped and named `.json.gz`.
    """
    leading_cols = [key.lstrip("-") for key in order_by]
    sort_keys = [
        *order_by,
        *(column for column in df.columns if column not in leading_cols),
    ]
    sort_exprs = [
        F.desc_nulls_last(key[1:]) if key.startswith("-") else F.asc_nulls_last(key)
        for key in sort_keys
    ]
    formatted_df = select_columns(
        df, **{field.name: _format_field(field) for field in df.schema}
    )
    writer = formatted_df.orderBy(*sort_exprs).write.options(
        **(_GZIP if compressed else {})
    )
    writer.json(path, dateFormat="yyyy-MM-dd", ignoreNullFields=False)


def _format_field(field: StructField) -> Sql:
    if isinstance(field.dataType, DoubleType):
        return f"round(nanvl({field.name}, NULL), {FLOAT_PLACES})"
    if (
        isinstance(field.dataType, DecimalType)
        and field.dataType.scale > DECIMAL_PLACES
    ):
        return f"round({field.name}, {DECIMAL_PLACES})"
    return field.name
