"""Test each warehouse layer built from the hand-written dataset against manually calculated results."""

from __future__ import annotations

import json
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from plumbline import Warehouse
from plumbline.operators.frames import with_columns
from plumbline.plans.rules import get_validation_spec
from plumbline.sources.layouts import LAYOUTS
from tests.support import story
from tests.support.compare import collect_by_key
from tests.support.story import SLATE, TARDY

# Each case is (table, key column, columns to check, expected values by key).
EXPECTED_RESULTS = [
    (
        "mart.dim_vendor",
        "vendor_name",
        "vendor_key payment_terms_days",
        {SLATE: (1, 30), TARDY: (2, 45)},
    ),
    (
        "mart.dim_project",
        "project_id",
        "project_key account_key pm_employee_key original_margin_pct",
        {"J1": (1, 1, 1, 0.2), "J2": (2, 2, 2, 0.25), "J3": (3, 1, 1, 0.1)},
    ),
    (
        "mart.fact_hours",
        "date_key",
        "hours worker_count",
        {20260307: (100, 2), 20260801: (80, 1), 20250201: (20, 1)},
    ),
    (
        "mart.fact_commitment",
        "commitment_id",
        "committed_total billed_to_date disputed_amount",
        {"M1": (Decimal("315000.01"), 3000, 2000), "M2": (157500, 0, 0)},
    ),
    (
        "mart.fact_sub_pay_app",
        "sub_pay_app_id",
        "vendor_key net_due",
        {"A1": (1, 900), "A2": (1, 1800)},
    ),
    (
        "mart.fact_inventory",
        "item_id",
        "preferred_vendor_key",
        {"W1": 2, "W2": None, "W3": None},
    ),
    ("staging.equipment", "equipment_id", "vendor_std", {"Q1": SLATE, "Q2": None}),
    (
        "metrics.project_cost_progress",
        "project_id",
        "actual_cost_to_date estimated_cost_at_completion pct_complete",
        {
            "J1": (500000, 1000000, 0.5),
            "J2": (50000, 150000, 1 / 3),
            "J3": (95000, 95000, 1.0),
        },
    ),
    (
        "metrics.project_margin",
        "project_id",
        "margin_fade_pts margin_fade_dollars share_of_fade fade_rank",
        {
            "J1": (15.24, 160000, 1.0, 1),
            "J2": (0, 0, None, 2),
            "J3": (5.0, 5000, None, None),
        },
    ),
    (
        "metrics.project_wip",
        "project_id",
        "over_under_billing billing_position",
        {
            "J1": (75000, "Over-billed"),
            "J2": (pytest.approx(-50000 / 3), "Under-billed"),
            "J3": (0, "Closed"),
        },
    ),
    (
        "metrics.change_order_exposure",
        "project_id",
        "pending_pct_of_contract oldest_pending_age_days rejected_co_count avg_approval_cycle_days",
        {"J1": (0.1, 29, 0, 10), "J2": (0, None, 1, 3), "J3": (0, None, 0, None)},
    ),
    (
        "metrics.backlog",
        "reference_id",
        "backlog_amount",
        {"J1": 525000, "J2": pytest.approx(400000 / 3), "D3": 300000},
    ),
    (
        "metrics.project_schedule_variance",
        "project_id",
        "planned_pct_complete schedule_variance_pts",
        {"J1": (0.84375, -34.4), "J2": (0.84375, -51.0), "J3": (1, 0)},
    ),
    (
        "metrics.win_rate_by_unit",
        "business_unit",
        "weighted_open_amount win_rate win_rate_by_value",
        {"Building": (300000, 2 / 3, 0.65), "Manufacturing": (0, 1, 1)},
    ),
    (
        "metrics.latest_bid",
        "opportunity_id",
        "bid_count bid_id bid_margin_pct",
        {"D4": (3, "B2", 0.1)},
    ),
    (
        "metrics.safety_by_project",
        "project_id",
        "trir_all hours_12m peak_incidents_in_window peak_window_start",
        {
            "J1": (2000, 100, 5, date(2026, 3, 1)),
            "J2": (0, 80, None, None),
            "J3": (0, 0, None, None),
        },
    ),
    (
        "metrics.safety_by_unit",
        "business_unit",
        "trir_all",
        {"Building": 200000 / 120, "Manufacturing": 0},
    ),
    (
        "metrics.vendor_scorecard",
        "vendor_name",
        "on_time_rate avg_days_late overdue_open_amount vendor_type",
        {SLATE: (0, 15, 7500, "Subcontractor"), TARDY: (0.4, 12.6, 0, "Supplier")},
    ),
    (
        "metrics.long_lead_watch",
        "po_line_id",
        "risk",
        {"L30": "Overdue", "L32": "Due within 30 days", "L33": "On order"},
    ),
    (
        "metrics.three_way_match_exceptions",
        "po_line_id",
        "exception_type exception_amount age_days",
        {
            "L21": ("Invoice above received value (>5%)", Decimal("50.01"), None),
            "L22": ("Received, not invoiced", 1000, 31),
            "L30": ("Invoiced, not received", 7000, None),
        },
    ),
    (
        "metrics.ap_open_items",
        "reference_id",
        "amount_open aging_bucket is_held",
        {
            "I2": (Decimal("1050.01"), "2 1-30", True),
            "I3": (7000, "1 Current", False),
            "A2": (1800, "2 1-30", True),
        },
    ),
    (
        "metrics.ar_open_items",
        "billing_id",
        "amount_open days_past_due account_name",
        {"P1": (540000, 121, "Harbour Trust")},
    ),
    (
        "metrics.subcontract_position",
        "commitment_id",
        "net_payable is_overbilled oldest_unpaid_days_past_due",
        {"M1": (1900, False, 26)},
    ),
    (
        "metrics.commitment_vs_budget",
        "project_id",
        "is_over_committed actual_cost",
        {"J1": (True, 200000), "J2": (False, 50000)},
    ),
    (
        "metrics.retainage_position",
        "project_id",
        "retainage_receivable_from_owner retainage_payable_to_subs",
        {"J1": (60000, 200), "J2": (5000, 0), "J3": (0, 0)},
    ),
    (
        "metrics.project_procurement",
        "project_id",
        "po_released_pct",
        {"J1": None, "J2": 1000 / 157500, "J3": None},
    ),
    (
        "metrics.equipment_by_unit",
        "equipment_id",
        "utilization rented_idle_cost",
        {"Q1": (0.75, 3600), "Q2": (0, None)},
    ),
    (
        "metrics.equipment_by_project",
        "project_id",
        "units_used utilization rented_cost rented_idle_cost",
        {"J1": (2, 0.25, 9900, 3600), "J2": (1, 1, 19800, 0)},
    ),
    (
        "metrics.inventory_status",
        "item_id",
        "reorder_status days_of_cover stockout_risk suggested_order_value",
        {
            "W1": ("Below reorder point", 22.5, True, 1000),
            "W2": ("Low", None, None, None),
            "W3": ("OK", 25, False, None),
        },
    ),
    (
        "metrics.rfi_by_project",
        "project_id",
        "rfis_overdue avg_days_open avg_response_days open_schedule_impact_days",
        {"J1": (3, 30, None, 7), "J2": (0, None, 7, 0)},
    ),
    (
        "metrics.rfi_open_detail",
        "rfi_id",
        "days_past_due",
        {"F1": 46, "F2": 15, "F3": 1, "F4": 0},
    ),
    (
        "metrics.submittal_by_project",
        "project_id",
        "submittals_late resubmittals avg_review_days",
        {"J1": (1, 1, 10)},
    ),
    (
        "metrics.schedule_by_project",
        "project_id",
        "final_slip_days worst_slip_days next_milestone schedule_status",
        {"J1": (31, 50, "Roof on", "Late"), "J2": (30, 30, "Handover", "At risk")},
    ),
    (
        "metrics.project_summary",
        "project_id",
        "project_manager account_name ap_held rfis_open equipment_cost",
        {
            "J1": ("Ada Marsh", "Harbour Trust", Decimal("2850.01"), 4, 9900),
            "J2": ("Bo Šimek", "Mill Works", 0, 0, 19800),
            "J3": ("Ada Marsh", "Harbour Trust", 0, 0, 0),
        },
    ),
    (
        "metrics.portfolio_kpis",
        "active_jobs",
        "portfolio_projected_margin jobs_with_fade win_rate trir_all",
        {2: (0.08, 1, 0.75, 1000)},
    ),
    (
        "metrics.operations_kpis",
        "open_po_lines",
        "open_po_value jobs_late jobs_at_risk rfis_overdue retainage_payable inventory_value equipment_utilization",
        {4: (17300, 1, 1, 3, 200, 775, 0.5)},
    ),
]


@pytest.mark.parametrize(
    ("table", "key", "columns", "expected"),
    EXPECTED_RESULTS,
    ids=[case[0] for case in EXPECTED_RESULTS],
)
def test_table_matches_expected_values(built, table, key, columns, expected):
    assert collect_by_key(built[table], key, *columns.split()) == expected


def test_cumulative_cost_and_billing_curves(built):
    cost_df = built["metrics.project_cost_curve"].filter("project_id = 'J2'")
    assert collect_by_key(
        cost_df, "month_number", "budget_cum", "actual_cum", "forecast_cum"
    ) == {
        1: (23437.5, 0, 0),
        2: (75000, 50000, 50000),
        3: (126562.5, 50000, 50000),
        4: (150000, None, 150000),
    }
    billing_df = built["metrics.project_billing_curve"].filter("project_id = 'J2'")
    assert collect_by_key(billing_df, "month_end", "billed_cum", "earned_cum") == {
        date(2026, 7, 31): (0, 0),
        date(2026, 8, 31): (50000, 66666.67),
        date(2026, 9, 30): (50000, 66666.67),
    }


def test_quarantines_only_invalid_records_with_raw_values(built):
    rejected_rows = built["staging.reject_ledger"].collect()
    actual = Counter(
        (row.source_table, row.reject_reason, *json.loads(row.raw_row_json).items())
        for row in rejected_rows
    )
    assert actual == Counter(
        (export, reason, *row.items()) for export, reason, row in story.defective_rows()
    )
    assert all(row.source_key and row.rejected_at for row in rejected_rows)
    staged_counts = collect_by_key(
        built["ops.staging_audit"], "table_name", "staged_rows"
    )
    assert staged_counts == {
        export: len(story.clean_rows(export)) for export in LAYOUTS
    }


def test_invalid_records_cover_every_validation_rule(built):
    specs = [get_validation_spec(export, built.params) for export in LAYOUTS]
    rules = {
        (spec.table, rule.reason)
        for spec in specs
        for rule in (*spec.rules, spec.duplicates)
        if rule
    }
    assert rules == {(export, reason) for export, reason, _ in story.DEFECTS}


def test_builds_all_dimensions_facts_and_summary_columns(built):
    assert len(built.names("mart.dim_*")) == 7
    assert len(built.names("mart.fact_*")) == 17
    assert len(built["metrics.project_summary"].columns) == 77


def test_max_decimal_amounts_do_not_overflow(built):
    max_amount_expr = "cast(9999999999999999.99 AS decimal(18,2))"
    staged = built.layer("staging")
    staged["projects"] = with_columns(
        staged["projects"], original_contract_value=max_amount_expr
    )
    staged["budget_lines"] = with_columns(
        staged["budget_lines"],
        revised_budget=max_amount_expr,
        estimate_to_complete=max_amount_expr,
    )
    staged["actual_costs"] = with_columns(
        staged["actual_costs"], amount=max_amount_expr
    )
    wh = Warehouse(
        built.spark, given={f"staging.{name}": df for name, df in staged.items()}
    )

    def get_j2_metrics(table, condition="true"):
        return (
            wh[f"metrics.{table}"].filter(f"project_id = 'J2' AND {condition}").first()
        )

    assert get_j2_metrics("project_wip")[-2:] == ((50000 - 5e15) / 1e16, "Under-billed")
    assert get_j2_metrics("project_schedule_variance").schedule_variance_pts == -34.4
    assert get_j2_metrics("project_billing_curve", "cost_cum > 0").earned_cum == 5e15
    assert (
        get_j2_metrics("project_cost_curve", "actual_cum IS NULL").forecast_cum > 1e16
    )
    assert wh["metrics.portfolio_kpis"].first().backlog_active == pytest.approx(9e15)
    assert set(collect_by_key(wh["ops.outsized_jobs"], "project_id")) == {
        "J1",
        "J2",
        "J3",
    }
    assert built["ops.outsized_jobs"].isEmpty()


def test_share_of_fade_includes_negative_contract_with_positive_fade_points(built):
    # J2 now has a bid margin of 1 + 150,000 / 100,000 and, with no remaining cost, a projected margin of 1.5.
    staged = built.layer("staging")
    contract_expr = (
        "cast(if(project_id = 'J2', -100000, original_contract_value) AS decimal(18,2))"
    )
    remaining_cost_expr = (
        "cast(if(project_id = 'J2', 0, estimate_to_complete) AS decimal(18,2))"
    )
    staged["projects"] = with_columns(
        staged["projects"], original_contract_value=contract_expr
    )
    staged["budget_lines"] = with_columns(
        staged["budget_lines"], estimate_to_complete=remaining_cost_expr
    )
    wh = Warehouse(
        built.spark, given={f"staging.{name}": df for name, df in staged.items()}
    )
    fade_columns = ("margin_fade_pts", "margin_fade_dollars", "share_of_fade")
    margins = collect_by_key(wh["metrics.project_margin"], "project_id", *fade_columns)
    assert margins == {
        "J1": (15.24, 160000, 8 / 3),
        "J2": (100, -100000, -5 / 3),
        "J3": (5, 5000, None),
    }
