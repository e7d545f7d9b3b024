"""Check that physical plans scale on a cluster, where no table is small enough to broadcast."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from plumbline import Warehouse
from plumbline.analysis.sketches import workforce
from plumbline.operators.frames import select_columns
from plumbline.plans.rules import get_validation_spec
from plumbline.plans.staging import validate_export_rows
from plumbline.plans.warehouse import DEFINITIONS
from plumbline.session import parallel_map
from plumbline.sources.layouts import LAYOUTS
from tests.support.settings import CLUSTER_LIKE_CONF, configured, physical_plan

# Fixed-size results, which are allowed to use a single partition.
BOUNDED_TABLES = {"mart.dim_date", "metrics.portfolio_kpis", "metrics.operations_kpis"}
AQE_DISABLED_CONF = {
    **CLUSTER_LIKE_CONF,
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "24",
}


@pytest.fixture(scope="module")
def plans(spark, built):
    """Return each table's physical plan, built from its materialized upstream tables."""
    with configured(spark, CLUSTER_LIKE_CONF):
        physical_plans = parallel_map(
            spark,
            lambda definition: physical_plan(definition.build(built)),
            DEFINITIONS.values(),
        )
    return dict(zip(DEFINITIONS, physical_plans, strict=True))


def find_tables_matching(plans, pattern):
    return {
        name
        for name, plan in plans.items()
        if re.search(pattern, plan.partition("===== Subqueries")[0])
    }


def test_plans_have_no_cartesian_joins_nested_loops_or_python_udfs(plans):
    assert (
        find_tables_matching(plans, "Cartesian|NestedLoop|EvalPython|InPandas|InArrow")
        == set()
    )


def test_only_bounded_tables_use_single_partition(plans):
    assert find_tables_matching(plans, "SinglePartition") == BOUNDED_TABLES


def test_only_cost_code_lookup_is_always_broadcast(plans):
    assert find_tables_matching(plans, "BroadcastExchange") == {
        "staging.actual_costs",
        "rejects.actual_costs",
        "mart.fact_cost",
        "mart.fact_budget",
        "mart.fact_purchase_order",
        "mart.fact_commitment",
    }


def test_partial_deduplication_runs_before_shuffle(built, plans):
    deduplicated_tables = {
        f"staging.{export}"
        for export in built.exports
        if get_validation_spec(export, built.params).duplicates
    }
    assert (
        find_tables_matching(plans, r"row_number\(\), 1, Partial")
        == deduplicated_tables
    )


def columns_read(df):
    columns_by_export = {}
    for export, schema in re.findall(
        r"/(\w+)\.parquet\]\n(?:.+\n)*?ReadSchema: struct<(.*)>", physical_plan(df)
    ):
        columns_by_export.setdefault(export, set()).update(
            re.findall(r"(\w+):", schema)
        )
    return columns_by_export


def test_metrics_scan_only_required_exports_and_columns(spark, messy_dir):
    wh = Warehouse.over(spark, messy_dir)
    progress_columns = columns_read(wh["metrics.project_cost_progress"])
    assert set(progress_columns) == {"projects", "budget_lines", "actual_costs"}
    assert progress_columns["actual_costs"] == {
        "project_id",
        "cost_code",
        "period",
        "amount",
        "description",
    }
    assert set(columns_read(wh["metrics.change_order_exposure"])) == {
        "projects",
        "budget_lines",
        "change_orders",
    }

    long_lead_columns = columns_read(wh["metrics.long_lead_watch"])
    assert "po_receipts" not in long_lead_columns
    assert (
        long_lead_columns["actual_costs"]
        == long_lead_columns["ap_invoices"]
        == {"vendor_name"}
    )


def get_executed_shuffles(spark, build_df):
    """Return the partition keys and input columns of each hash shuffle in the executed plan."""
    with configured(spark, CLUSTER_LIKE_CONF):
        df = build_df()
        df.collect()
    shuffle_pattern = r"\) Exchange\nInput.*?: (.*)\nArguments: hashpartitioning(.*)\n\n\(\d+\) ShuffleQueryStage"
    matches = re.findall(shuffle_pattern, physical_plan(df))
    return [
        tuple(set(re.findall(r"(\w+)#", part)) for part in (keys, columns))
        for columns, keys in matches
    ]


def test_vendor_spellings_are_counted_once(spark, messy_dir):
    shuffles = get_executed_shuffles(
        spark, lambda: Warehouse.over(spark, messy_dir)["staging.purchase_orders"]
    )
    assert [keys for keys, _ in shuffles].count({"spelling"}) == 1


def test_duplicate_detection_uses_one_shuffle(spark, messy_dir):
    shuffles = get_executed_shuffles(
        spark, lambda: Warehouse.over(spark, messy_dir)["rejects.billings"]
    )
    assert sum("invoice_no" in keys for keys, _ in shuffles) == 1


@pytest.mark.parametrize(
    ("result", "mark"),
    [(workforce, "regular_hours"), (lambda wh: wh["mart.fact_cost"], "amount")],
)
def test_rows_are_shuffled_by_project_id_only_once(spark, messy_dir, result, mark):
    shuffles = get_executed_shuffles(
        spark, lambda: result(Warehouse.over(spark, messy_dir))
    )
    assert (
        sum("project_id" in keys and mark in columns for keys, columns in shuffles) == 1
    )


@pytest.mark.parametrize("fact", ["mart.fact_cost", "mart.fact_hours"])
def test_month_filter_prunes_fact_table_partitions(built, fact):
    plan = physical_plan(built[fact].where("month_key = 202603"))
    assert re.search(r"PartitionFilters: .*month_key#\d+ = 202603", plan)
    assert built[fact].where("month_key <> date_key DIV 100").isEmpty()


@pytest.fixture
def made_up(spark):
    """Factory for a raw export's name and DataFrame, built from SQL expressions over `id`. Other columns are null."""

    def make_export(name, row_count, **expressions):
        columns = {
            column: f"string({expressions.get(column, 'NULL')})"
            for column in LAYOUTS[name]
        }
        return f"raw.{name}", select_columns(
            spark.range(0, row_count, 1, 24), **columns
        )

    return make_export


@pytest.mark.parametrize("export", ["actual_costs", "timecards"])
def test_hot_project_key_and_null_vendors_cause_no_skew_without_aqe(
    spark, made_up, export
):
    project_expr = "if(id % 3 = 0, 0, id % 499)"
    date_expr = "'2026-01-31'"
    code_expr = "'03-300'"
    vendor_expr = "if(id % 5 = 0, NULL, id % 997)"
    raw_tables = [
        made_up("projects", 499, project_id="id"),
        made_up("employees", 997, employee_id="id"),
        made_up("budget_lines", 1, cost_code=code_expr),
        made_up(
            "actual_costs",
            24_000,
            project_id=project_expr,
            cost_code=code_expr,
            period=date_expr,
            amount="id",
            vendor_name=vendor_expr,
        ),
        made_up(
            "timecards",
            24_000,
            employee_id="id % 997",
            project_id=project_expr,
            regular_hours="8",
            overtime_hours="0",
        ),
    ]
    with configured(spark, AQE_DISABLED_CONF):
        staged_df = Warehouse(spark, given=dict(raw_tables))[f"staging.{export}"]
        # With the vendor column pruned, rows keep the partitioning from the projects join.
        for df in (staged_df, staged_df.select("project_id")):
            partition_sizes = Counter(
                row[0] for row in df.selectExpr("spark_partition_id()", "*").collect()
            )
            assert (
                partition_sizes.total() == 24_000
                and max(partition_sizes.values()) < 0.12 * 24_000
            )


@pytest.mark.parametrize("is_rare", [True, False])
def test_validation_avoids_shuffle_when_orphan_keys_fit_in_broadcast(
    spark, made_up, is_rare
):
    orphan_key_expr = "-1 - id % 7" if is_rare else "xxhash64(id)"
    employee_expr = (
        f"CASE id % 4 WHEN 0 THEN {orphan_key_expr} WHEN 1 THEN NULL ELSE id % 5000 END"
    )
    raw_tables = [
        made_up("projects", 5000, project_id="id"),
        made_up("employees", 10_000, employee_id="id % 5000"),
        made_up(
            "timecards",
            24_000,
            employee_id=employee_expr,
            project_id="id % 5000",
            regular_hours="8",
            overtime_hours="0",
        ),
    ]
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        wh = Warehouse(spark, given=dict(raw_tables))
        validated_df, _ = validate_export_rows(wh, "timecards", wh["raw.timecards"])
        assert ("hashpartitioning" not in physical_plan(validated_df)) == is_rare
        assert Counter(row.reject_reason for row in validated_df.collect()) == {
            None: 12_000,
            "orphan_employee_fk": 12_000,
        }


@pytest.mark.parametrize("export", ["po_receipts", "ap_invoices"])
def test_hot_po_line_keys_cause_no_skew_without_aqe(spark, made_up, export):
    po_line_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN -1 ELSE id % 997 END"
    date_expr = "'2026-01-31'"
    raw_tables = [
        made_up("projects", 1, project_id="id"),
        made_up(
            "purchase_orders",
            997,
            po_line_id="id",
            project_id="0",
            quantity="1",
            ordered_amount="1",
            order_date=date_expr,
        ),
        made_up(
            "po_receipts",
            36_000,
            receipt_id="id",
            po_line_id=po_line_expr,
            received_qty="1",
        ),
        made_up(
            "ap_invoices",
            36_000,
            invoice_id="id",
            po_line_id=po_line_expr,
            amount="1",
            invoice_date=date_expr,
        ),
    ]
    with configured(spark, AQE_DISABLED_CONF):
        wh = Warehouse(spark, given=dict(raw_tables))
        validated_df, _ = validate_export_rows(wh, export, wh[f"raw.{export}"])
        partition_sizes, reason_counts = map(
            Counter,
            zip(
                *validated_df.selectExpr(
                    "spark_partition_id()", "reject_reason"
                ).collect()
            ),
        )
    assert reason_counts == {None: 24_000, "orphan_po_fk": 12_000}
    assert max(partition_sizes.values()) < 0.12 * 36_000


def test_validation_does_not_reparse_values_in_filter(spark, messy_dir):
    plan = physical_plan(Warehouse.over(spark, messy_dir)["staging.timecards"])
    assert "RLIKE" in plan and not re.search("Condition : .*RLIKE", plan)
