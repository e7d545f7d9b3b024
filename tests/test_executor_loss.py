"""Test that results are recomputed correctly after a simulated executor loss."""

from __future__ import annotations

import pytest

from plumbline import Warehouse
from plumbline.crosscheck import build_query
from tests.support.compare import assert_tables_equal, run_sql
from tests.support.settings import CLUSTER_LIKE_CONF, configured, simulate_executor_loss


@pytest.mark.parametrize(
    "name",
    ["mart.fact_purchase_order", "metrics.project_margin", "staging.reject_ledger"],
)
def test_keys_ranks_and_deduplication_are_deterministic_on_recompute(
    spark, messy_dir, name
):
    with configured(spark, CLUSTER_LIKE_CONF):
        df = Warehouse.over(spark, messy_dir)[name].drop("rejected_at")
        df.collect()
        simulate_executor_loss(spark)
        assert_tables_equal(df, run_sql(build_query(name.partition(".")[2]), messy_dir))
