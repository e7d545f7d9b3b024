"""Test surrogate key lookups when no dimension is small enough to broadcast."""

from __future__ import annotations

from plumbline import Warehouse
from plumbline.operators import joins
from plumbline.operators.frames import select_columns
from tests.support.compare import collect_by_key
from tests.support.settings import CLUSTER_LIKE_CONF, configured


def test_replicates_only_skewed_project_keys(spark, monkeypatch):
    replicated_dfs, replicate = [], joins._copied
    monkeypatch.setattr(
        joins,
        "_copied",
        lambda *args: replicated_dfs.append(replicate(*args)) or replicated_dfs[-1],
    )
    projects_df = select_columns(
        spark.range(1000), project_id="string(id)", project_key="id"
    )
    timecards_df = select_columns(
        spark.range(0, 30_000, 1, 6),
        project_id="string(if(id < 10000, 0, id % 1000))",
        employee_id="string(id)",
        week_ending="DATE'2026-01-31'",
        regular_hours="1.0",
        overtime_hours="0.0",
    )
    wh = Warehouse(
        spark,
        given={
            "staging.projects": projects_df,
            "keys.projects": projects_df,
            "staging.timecards": timecards_df,
        },
    )
    with configured(spark, {**CLUSTER_LIKE_CONF, "spark.sql.shuffle.partitions": "8"}):
        assert collect_by_key(
            wh["mart.fact_hours"], "project_key", "hours"
        ) == dict.fromkeys(range(1000), 20) | {0: 10_020}
    assert [df.count() for df in replicated_dfs] == [999 + 8]
