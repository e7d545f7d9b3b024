"""Test that data quality checks pass on a valid warehouse and fail when synthetic faults are injected."""

from __future__ import annotations

from datetime import UTC, date, datetime

import pytest
from pyspark.errors import AnalysisException

from plumbline import Warehouse
from plumbline.operators.frames import with_columns
from plumbline.quality.checks import raw_profile, get_all_checks
from plumbline.quality.drill import Fault, run_fault_injection
from plumbline.quality.history import CheckHistory, summarise_run
from plumbline.quality.runner import get_applicable_checks, run_checks
from plumbline.quality.terms import ForeignKey, build_foreign_key_view, count_orphans
from tests.support.compare import collect_by_key


def doubled(rows):
    return rows.union(rows)


def drop_rows(condition):
    return lambda rows: rows.filter(f"NOT ({condition})")


def override_columns(**exprs):
    return lambda rows: with_columns(rows, **exprs)


def nullify_column(column):
    return override_columns(**{column: f"if(false, {column}, NULL)"})


# Each case is (table, corrupting transform, IDs of the checks expected to fail).
CORRUPTION_CASES = [
    ("raw.timecards", drop_rows("true"), "RAW-001 STG-062"),
    ("staging.actual_costs", doubled, "STG-001 STG-060 STG-064 MRT-011"),
    (
        "staging.actual_costs",
        override_columns(project_id="'J9'", cost_code="'99-999'"),
        "STG-020 STG-021",
    ),
    (
        "staging.actual_costs",
        override_columns(amount="-amount", period="period + 1"),
        "STG-040 STG-041",
    ),
    ("staging.actual_costs", nullify_column("period"), "STG-030"),
    ("staging.billings", doubled, "STG-002 STG-003 STG-061 STG-065 MRT-013 MET-006"),
    ("staging.billings", nullify_column("project_id"), "STG-022 STG-031"),
    (
        "staging.billings",
        override_columns(retainage_held="gross_billed + 0.01"),
        "STG-043",
    ),
    ("staging.change_orders", doubled, "STG-004 MET-005"),
    (
        "staging.change_orders",
        override_columns(project_id="'J9'", status="'Pending'"),
        "STG-023 STG-047",
    ),
    ("staging.change_orders", nullify_column("status"), "STG-034"),
    ("staging.timecards", doubled, "STG-005 MRT-014"),
    ("staging.timecards", override_columns(overtime_hours="40.1"), "STG-044"),
    ("staging.timecards", nullify_column("week_ending"), "STG-036"),
    ("staging.safety_incidents", doubled, "STG-006"),
    ("staging.opportunities", doubled, "STG-007 MET-004"),
    ("staging.opportunities", override_columns(probability="0.5"), "STG-045"),
    ("staging.opportunities", nullify_column("stage"), "STG-035"),
    ("staging.bids", doubled, "STG-008"),
    ("staging.projects", doubled, "STG-009 STG-063 MET-024"),
    (
        "staging.projects",
        override_columns(status="'Done'", planned_end_date="start_date"),
        "STG-046 STG-049",
    ),
    ("staging.projects", nullify_column("project_name"), "STG-032"),
    ("staging.employees", doubled, "STG-010"),
    ("staging.employees", drop_rows("true"), "STG-024 STG-025 STG-028"),
    (
        "staging.budget_lines",
        override_columns(project_id="'J9'", approved_co_budget="1"),
        "STG-011 STG-027 STG-048",
    ),
    ("staging.budget_lines", nullify_column("estimate_to_complete"), "STG-033"),
    ("staging.accounts", override_columns(account_id="'K1'"), "STG-012 STG-026"),
    ("staging.vendor_map", override_columns(vendor_std="raw_name"), "STG-013"),
    (
        "staging.purchase_orders",
        override_columns(vendor_std="'Nobody'", order_date="promised_date + 1"),
        "STG-070 STG-072",
    ),
    ("staging.inventory_items", override_columns(on_hand_qty="-5"), "STG-071"),
    (
        "staging.reject_ledger",
        drop_rows("reject_reason = 'future_period'"),
        "STG-060 STG-062 STG-064 MRT-012",
    ),
    ("staging.reject_ledger", nullify_column("source_key"), "STG-066"),
    ("mart.dim_project", doubled, "MRT-001 MET-002"),
    ("mart.dim_project", nullify_column("pm_employee_key"), "MRT-004"),
    ("mart.dim_date", drop_rows("date_key = 20260930"), "MRT-003 MRT-005"),
    ("mart.dim_employee", override_columns(hourly_rate="0"), "MRT-006"),
    ("mart.fact_cost", drop_rows("cost_id = 'C1'"), "MRT-010 MRT-011 MRT-012"),
    ("mart.fact_budget", doubled, "MRT-002 MRT-010 MRT-015"),
    ("mart.fact_purchase_order", doubled, "MRT-050 MET-020"),
    ("mart.fact_purchase_order", drop_rows("po_line_id = 'L20'"), "MRT-051 MRT-052"),
    ("mart.fact_purchase_order", nullify_column("vendor_key"), "MRT-054"),
    ("mart.fact_commitment", drop_rows("true"), "MRT-053"),
    ("mart.fact_sub_pay_app", drop_rows("sub_pay_app_id = 'A1'"), "MET-023"),
    ("mart.fact_receipt", doubled, "MET-021"),
    ("mart.fact_safety", doubled, "MET-008"),
    (
        "metrics.project_cost_progress",
        override_columns(pct_complete="-pct_complete"),
        "MET-001",
    ),
    ("metrics.project_margin", doubled, "MET-007"),
    (
        "metrics.portfolio_kpis",
        override_columns(total_backlog="total_backlog + 0.02"),
        "MET-003",
    ),
    ("metrics.aging_summary", drop_rows("ledger = 'AR'"), "MET-022"),
]
FAULTS = [
    Fault(f"{table} {check_ids}", table, transform, tuple(check_ids.split()))
    for table, transform, check_ids in CORRUPTION_CASES
]


@pytest.fixture(scope="module")
def rehearsed(built):
    return run_fault_injection(built, FAULTS).collect()


def test_valid_warehouse_passes_all_checks(spark, refreshed):
    run_df = CheckHistory(spark, refreshed[0]).latest_run()
    assert len(collect_by_key(run_df, "check_name")) == 101
    assert {(row.status, row.gate_open) for row in summarise_run(run_df).collect()} == {
        ("PASS", True),
        ("INFO", True),
    }
    assert collect_by_key(
        run_df.filter("check_id LIKE 'BIZ%'"), "check_id", "rows_affected"
    ) == {
        "BIZ-001": 2,
        "BIZ-002": 1,
        "BIZ-003": 1,
        "BIZ-004": 1,
        "BIZ-005": 3,
        "BIZ-006": 1,
        "BIZ-007": 1,
        "BIZ-008": 1,
    }


@pytest.mark.parametrize("fault", FAULTS, ids=lambda fault: fault.name)
def test_injected_fault_blocks_publication(rehearsed, fault):
    actual = {
        row.check_id: (row.status, row.blocks_publication)
        for row in rehearsed
        if row.fault == fault.name
    }
    assert actual == dict.fromkeys(fault.check_ids, ("FAIL", True))


def test_faults_cover_every_critical_check(built):
    critical_ids = {
        check.id
        for check in get_all_checks(built.params)
        if check.severity == "critical"
    }
    assert critical_ids == {
        check_id for fault in FAULTS for check_id in fault.check_ids
    }


def test_skips_checks_for_missing_exports(spark, messy_dir):
    wh = Warehouse.over(spark, messy_dir)
    assert len(get_applicable_checks(wh, get_all_checks(wh.params))) == 92


def test_latest_run_is_selected_by_timestamp_only(spark, built, tmp_path):
    history = CheckHistory(spark, str(tmp_path))
    assert history.latest_run().collect() == []
    for run_id, month in (("3", 7), ("1", 11), ("2", 9)):
        wh = built.as_of(date(2026, month, 30))
        results = run_checks(
            wh, [check for check in raw_profile(wh.params) if check.id == "RAW-010"]
        )
        history.append(results, run_id, datetime(2026, month, 30, tzinfo=UTC))
    with pytest.raises(AnalysisException):
        history.append(results, "2")
    assert [tuple(row) for row in history.latest_with_run_counts().collect()] == [
        ("RAW-010", "1", "INFO", 2, 3)
    ]
    assert collect_by_key(history.all_runs(), "run_id", "rows_affected") == {
        "3": 6,
        "2": 3,
        "1": 2,
    }


def test_valid_foreign_keys_do_not_inflate_view_cardinality(spark):
    df = spark.range(6000).selectExpr(
        "id % 1000 AS job", "id % 3 AS code", "if(id % 2 = 0, id, NULL) AS worker"
    )
    tables = {
        "rows": df,
        "jobs": spark.range(1000),
        "codes": spark.range(2),
        "workers": spark.range(6000),
    }
    foreign_keys = (
        ForeignKey("job", "jobs", "id"),
        ForeignKey("code", "codes", "id"),
        ForeignKey("worker", "workers", "id", optional=True),
    )
    view = build_foreign_key_view("rows", *foreign_keys)
    orphan_count_exprs = [
        count_orphans(view, *subset).measure.aggregate
        for subset in (*zip(foreign_keys), foreign_keys)
    ]
    actual = (
        view.frame(tables)
        .selectExpr("count(*)", view.rows().aggregate, *orphan_count_exprs)
        .first()
    )
    assert tuple(actual) == (6, 6000, None, 2000, None, 2000)
