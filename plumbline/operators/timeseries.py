"""Time series operators over calendar dates.

Each operator expects pre-aggregated input with at most one row per key and day. This bounds each window
partition by the number of calendar days, regardless of how many events the key has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from plumbline.functions import Sql
from plumbline.operators.frames import select_columns, with_columns


def build_month_spine(df: DataFrame, start_date: Sql, num_months: Sql) -> DataFrame:
    """Explode each row into `num_months` monthly rows, starting with the month of `start_date`.

    Adds `month_number` (1-based) and `month_end`. Rows where `num_months` is null or less than 1 are dropped.
    """
    exploded_df = select_columns(
        df,
        "*",
        month_number=f"explode(if({num_months} >= 1, sequence(1L, {num_months}), NULL))",
    )
    return with_columns(
        exploded_df,
        month_end=f"last_day(add_months({start_date}, int(month_number) - 1))",
    )


def add_running_totals(
    daily_df: DataFrame, key: str, day: str, **measures: Sql
) -> DataFrame:
    """Add a running total of each measure per key, up to and including the current day. Nulls count as 0."""
    window = f"PARTITION BY {key} ORDER BY {day} ROWS UNBOUNDED PRECEDING"
    return with_columns(
        daily_df,
        **{
            name: f"sum(coalesce({expr}, 0)) OVER ({window})"
            for name, expr in measures.items()
        },
    )


def add_forward_totals(
    daily_df: DataFrame, key: str, day: str, window_days: int, **measures: Sql
) -> DataFrame:
    """Add a forward rolling sum of each measure per key, over `window_days` days starting with the current day."""
    window = f"PARTITION BY {key} ORDER BY unix_date({day}) RANGE BETWEEN CURRENT ROW AND {window_days - 1} FOLLOWING"
    return with_columns(
        daily_df,
        **{name: f"sum({expr}) OVER ({window})" for name, expr in measures.items()},
    )
