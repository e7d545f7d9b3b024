"""Test that vendor names are canonicalized without shuffling all rows. All test data is synthetic."""

from __future__ import annotations

from collections import Counter

import pytest

from plumbline import Warehouse
from plumbline.operators import canonical, joins
from plumbline.operators.frames import select_columns
from plumbline.sources.layouts import LAYOUTS
from plumbline.sources.scratch import store
from tests.support.settings import configured, physical_plan

ROWS, FIRMS = 12_000, 997
LOW_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "1k"}
# 10% of rows have a variant spelling, 10% a null vendor, and 10% a vendor missing from the vendor map.
VENDOR_EXPR = f"concat(CASE id % 10 WHEN 0 THEN 'FIRM ' WHEN 1 THEN NULL WHEN 2 THEN 'New ' ELSE 'Firm ' END, id % {FIRMS})"
EXPECTED_VENDORS = Counter(
    (
        str(number),
        {1: None, 2: f"New {number % FIRMS}"}.get(
            number % 10, f"Firm {number % FIRMS}"
        ),
    )
    for number in range(ROWS)
)


def make_warehouse_with_commitments(spark, vendor_expr=VENDOR_EXPR):
    overrides = {"commitment_id": "id", "vendor_name": vendor_expr}
    column_exprs = {
        column: f"string({overrides.get(column, 'NULL')})"
        for column in LAYOUTS["commitments"]
    }
    vendor_map_df = select_columns(
        spark.range(2 * FIRMS),
        raw_name="concat(if(id % 2 = 0, 'FIRM ', 'Firm '), id div 2)",
        vendor_std="concat('Firm ', id div 2)",
    )
    input_tables = {
        "raw.commitments": select_columns(spark.range(0, ROWS, 1, 8), **column_exprs),
        "staging.vendor_map": store(vendor_map_df),
    }
    return Warehouse(spark, given=input_tables)


def collect_staged_vendors(wh):
    staged_df = wh.storing("staging.commitments")["staging.commitments"]
    return Counter(
        map(tuple, staged_df.select("commitment_id", "vendor_std").collect())
    )


def test_large_vendor_map_join_shuffles_only_variant_rows(spark, monkeypatch):
    row_counts, original_lookup = [], joins.lookup

    def lookup_spy(df, *args, **kwargs):
        row_counts.append(df.count())
        return original_lookup(df, *args, **kwargs)

    for module in (joins, canonical):
        monkeypatch.setattr(module, "lookup", lookup_spy)
    with configured(spark, LOW_BROADCAST_THRESHOLD_CONF):
        assert (
            collect_staged_vendors(make_warehouse_with_commitments(spark))
            == EXPECTED_VENDORS
        )
    assert row_counts == [ROWS // 10]


def test_stored_vendor_map_join_is_pruned_when_vendor_is_not_selected(spark):
    with configured(spark, LOW_BROADCAST_THRESHOLD_CONF):
        staged_df = make_warehouse_with_commitments(spark)["staging.commitments"]
        assert "Join" not in physical_plan(staged_df.select("commitment_id"))
        assert (
            Counter(
                map(tuple, staged_df.select("commitment_id", "vendor_std").collect())
            )
            == EXPECTED_VENDORS
        )


@pytest.mark.parametrize("words", [1, 50])
def test_saturated_bloom_filter_does_not_change_results(spark, monkeypatch, words):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    with configured(spark, LOW_BROADCAST_THRESHOLD_CONF):
        assert (
            collect_staged_vendors(make_warehouse_with_commitments(spark))
            == EXPECTED_VENDORS
        )


def test_skewed_variant_is_distributed_across_partitions_without_aqe(spark):
    wh = make_warehouse_with_commitments(spark, "'FIRM 7'")
    commitments_df = wh["raw.commitments"]
    vendor_map_df = wh["staging.vendor_map"]
    with configured(
        spark, {**LOW_BROADCAST_THRESHOLD_CONF, "spark.sql.adaptive.enabled": "false"}
    ):
        canonicalized_df = canonical.apply_spellings_in_place(
            commitments_df, "vendor_name", vendor_map_df, "vendor_std", commitments_df
        )
        rows_per_partition, vendor_counts = map(
            Counter,
            zip(
                *canonicalized_df.selectExpr(
                    "spark_partition_id()", "vendor_std"
                ).collect()
            ),
        )
    assert (
        vendor_counts == {"Firm 7": ROWS}
        and max(rows_per_partition.values()) <= ROWS // 2
    )
