"""Helpers for applying named SQL expressions to DataFrames and for combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plumbline.functions import Sql

Keys = str | Sequence[str]


def key_list(keys: Keys) -> list[str]:
    """Normalize one or more column names to a list."""
    return [keys] if isinstance(keys, str) else list(keys)


def select_columns(df: DataFrame, /, *columns: str, **exprs: Sql) -> DataFrame:
    """Select the given columns followed by the named expressions."""
    return df.selectExpr(
        *columns, *(f"{expr} AS {name}" for name, expr in exprs.items())
    )


def with_columns(df: DataFrame, /, **exprs: Sql) -> DataFrame:
    """Add the named expressions as columns, replacing any existing columns with the same names."""
    return df.withColumns({name: F.expr(expr) for name, expr in exprs.items()})


def filter_without_pushdown(df: DataFrame, condition: Sql) -> DataFrame:
    """Filter without predicate pushdown, so expensive columns in the condition are computed only once.

    Spark pushes a regular filter below the projection and inlines a column's expression at every reference.
    """
    return with_columns(
        df, _passes=f"explode(if({condition}, array(true), NULL))"
    ).drop("_passes")


def aggregate_by(df: DataFrame, keys: Keys = (), /, **aggs: Sql) -> DataFrame:
    """Group by `keys` and compute the named aggregates. Without keys, return exactly one row."""
    return df.groupBy(*key_list(keys)).agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in aggs.items())
    )


def zero_if_null(df: DataFrame, *columns: str) -> DataFrame:
    """Replace nulls with 0 in the given columns, for example after an outer join to totals."""
    return with_columns(df, **{column: f"coalesce({column}, 0)" for column in columns})


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    dfs = list(dfs)
    if len(dfs) <= 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_by_name(dfs[:middle]).unionByName(
        union_by_name(dfs[middle:]), allowMissingColumns=True
    )


def combine_single_rows(*single_row_dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames into one wide row, using a union instead of a cross join."""
    union_df = union_by_name(single_row_dfs)
    return aggregate_by(
        union_df, **{column: f"max({column})" for column in union_df.columns}
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small single-partition DataFrame of settings or results that can be read without a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, schema=to_arrow_schema(struct)), struct
    ).coalesce(1)
