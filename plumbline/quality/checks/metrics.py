"""Checks that reconcile metrics with their source tables and report business exceptions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from plumbline.functions import Sql
from plumbline.functions.aggregates import deterministic_sum, total
from plumbline.operators.frames import aggregate_by
from plumbline.params import RunParams
from plumbline.plans.metrics.cash import IS_LONG_OVERDUE
from plumbline.plans.metrics.equipment import NEEDS_REORDER
from plumbline.plans.metrics.procurement import IS_OVERPRICED
from plumbline.plans.metrics.subcontracts import IS_DISPUTED
from plumbline.plans.terms import (
    IS_ACTIVE,
    IS_OPEN_DEAL,
    IS_OPEN_ORDER,
    WEIGHTED_AMOUNT,
)
from plumbline.quality.runner import Check
from plumbline.quality.terms import (
    Reconciliation,
    Measure,
    View,
    expect_equal,
    expect_aggregate,
    measure,
    count_rows_where,
)

_SUMMARY = "metrics.project_summary"
_PROGRESS = "metrics.project_cost_progress"
_LINES = "metrics.po_line_status"


def _get_pending_changes_on_active_jobs(
    change_orders: DataFrame, projects: DataFrame
) -> DataFrame:
    pending = change_orders.filter("status = 'Pending'")
    pending_by_project = aggregate_by(
        pending, "project_id", copies="count(*)", amount="sum(amount)"
    )
    return pending_by_project.join(
        projects.filter(IS_ACTIVE), "project_id", "left_semi"
    )


def _sum_measure(table: str, column: Sql, where: Sql | None = None) -> Measure:
    return measure(table, total(column, where, scale=4))


def _kpi_measure(table: str, column: str) -> Measure:
    return measure(f"metrics.{table}", f"max({column})")


def _reconciliation_check(
    check_id: str, name: str, description: str, *terms: Reconciliation
) -> Check:
    return Check(check_id, name, "reconciliation", description, terms, once=True)


def metric_consistency(params: RunParams) -> list[Check]:
    """Return checks that metrics are in range, have no join fan-out, and reconcile with staging and the mart."""
    one_row_per_project = expect_equal(
        measure(_SUMMARY), measure(_SUMMARY, "count(DISTINCT project_id)")
    )
    pending_changes = View(
        ("staging.change_orders", "staging.projects"),
        _get_pending_changes_on_active_jobs,
    )
    payables = _kpi_measure("operations_kpis", "ap_open")
    receivables = _kpi_measure("operations_kpis", "ar_open")
    safety_table = "metrics.safety_by_project"
    return [
        Check(
            "MET-001",
            "progress_in_range",
            "range",
            "Each job's percent complete is known and between 0 and 1.",
            [count_rows_where(_PROGRESS, "(pct_complete BETWEEN 0 AND 1) IS NOT TRUE")],
        ),
        _reconciliation_check(
            "MET-002",
            "summary_covers_mart",
            "The job summary has one row for each job of the mart.",
            one_row_per_project,
            expect_equal(measure(_SUMMARY), measure("mart.dim_project")),
        ),
        _reconciliation_check(
            "MET-003",
            "backlog_ties_out",
            "Total backlog is the jobs' remaining work plus deals not yet started.",
            expect_equal(
                _kpi_measure("portfolio_kpis", "total_backlog"),
                (
                    measure(_SUMMARY, deterministic_sum("backlog_remaining")),
                    _sum_measure(
                        "mart.fact_opportunity", "amount", "is_awarded_unstarted"
                    ),
                ),
            ),
        ),
        _reconciliation_check(
            "MET-004",
            "open_deals_tie_out",
            "The weighted value of open deals is that of the staged deals.",
            expect_equal(
                _kpi_measure("portfolio_kpis", "weighted_open_amount"),
                _sum_measure("staging.opportunities", WEIGHTED_AMOUNT, IS_OPEN_DEAL),
            ),
        ),
        _reconciliation_check(
            "MET-005",
            "pending_revenue_ties_out",
            "Pending revenue is that of active jobs' staged change orders.",
            expect_equal(
                _kpi_measure("portfolio_kpis", "pending_co_revenue"),
                Measure(pending_changes, "sum(amount)"),
            ),
        ),
        _reconciliation_check(
            "MET-006",
            "billings_tie_out",
            "The work-in-progress report holds all staged billings.",
            expect_equal(
                _sum_measure("metrics.project_wip", "billed_to_date"),
                _sum_measure("staging.billings", "gross_billed"),
            ),
        ),
        Check(
            "MET-007",
            "fade_shares_are_whole",
            "logic",
            "The jobs' shares of margin fade add up to 1.",
            [
                expect_aggregate(
                    "metrics.project_margin", "abs(1 - sum(share_of_fade)) < 0.0001"
                )
            ],
        ),
        _reconciliation_check(
            "MET-008",
            "safety_ties_out",
            "Incident rates rest on the same hours and incidents as the mart.",
            expect_equal(
                _sum_measure(safety_table, "hours_all"),
                _sum_measure("mart.fact_hours", "hours"),
            ),
            expect_equal(
                _sum_measure(safety_table, "incidents_all"), measure("mart.fact_safety")
            ),
        ),
        Check(
            "MET-009",
            "completed_jobs_are_done",
            "logic",
            "A completed job has no cost left to spend.",
            [
                count_rows_where(
                    _PROGRESS, "status = 'Completed' AND pct_complete < 0.9999"
                )
            ],
            severity="warn",
        ),
        _reconciliation_check(
            "MET-020",
            "order_lines_tie_out",
            "Order-line statuses have the mart's lines and open value.",
            expect_equal(measure(_LINES), measure("mart.fact_purchase_order")),
            expect_equal(
                _sum_measure(_LINES, "ordered_amount", "is_open"),
                _sum_measure(
                    "mart.fact_purchase_order", "ordered_amount", IS_OPEN_ORDER
                ),
            ),
        ),
        _reconciliation_check(
            "MET-021",
            "documents_tie_out",
            "Order-line statuses hold every receipt and invoice of the mart once.",
            expect_equal(
                _sum_measure(_LINES, "received_amount"),
                _sum_measure("mart.fact_receipt", "received_amount"),
            ),
            expect_equal(
                _sum_measure(_LINES, "invoiced_amount"),
                _sum_measure("mart.fact_ap_invoice", "amount"),
            ),
        ),
        _reconciliation_check(
            "MET-022",
            "aging_ties_out",
            "Open balances are the same by age bucket, by job and in total.",
            expect_equal(
                _sum_measure("metrics.aging_summary", "amount_open", "ledger = 'AP'"),
                payables,
            ),
            expect_equal(
                _sum_measure("metrics.aging_summary", "amount_open", "ledger = 'AR'"),
                receivables,
            ),
            expect_equal(_sum_measure(_SUMMARY, "ap_open"), payables),
        ),
        _reconciliation_check(
            "MET-023",
            "subcontracts_tie_out",
            "Subcontracts have been billed what their pay applications ask.",
            expect_equal(
                _sum_measure(
                    "mart.fact_commitment",
                    "billed_to_date",
                    "commitment_type = 'Subcontract'",
                ),
                _sum_measure("mart.fact_sub_pay_app", "gross_billed"),
            ),
        ),
        _reconciliation_check(
            "MET-024",
            "summary_covers_staging",
            "The job summary has one row for each staged job.",
            one_row_per_project,
            expect_equal(measure(_SUMMARY), measure("staging.projects")),
        ),
    ]


def business_exceptions(params: RunParams) -> list[Check]:
    """Return info-level checks for items that need manual follow-up. They are reported but never block a refresh."""
    exceptions = (
        (
            "BIZ-001",
            "overdue_orders",
            "Order lines still open after the promised day.",
            _LINES,
            "is_overdue_open",
        ),
        (
            "BIZ-002",
            "uninvoiced_deliveries",
            "Order lines long awaiting an invoice.",
            _LINES,
            "received_not_invoiced",
        ),
        (
            "BIZ-003",
            "undelivered_invoices",
            "Order lines billed before any delivery.",
            _LINES,
            "invoiced_not_received",
        ),
        (
            "BIZ-004",
            "overpriced_invoices",
            "Order lines billed well above their value.",
            _LINES,
            IS_OVERPRICED,
        ),
        (
            "BIZ-005",
            "overdue_rfis",
            "RFIs whose answer is overdue.",
            "metrics.rfi_open_detail",
            "days_past_due > 0",
        ),
        (
            "BIZ-006",
            "items_to_reorder",
            "Items that need reordering.",
            "metrics.inventory_status",
            NEEDS_REORDER,
        ),
        (
            "BIZ-007",
            "stale_receivables",
            "Billings overdue by over 90 days.",
            "metrics.ar_open_items",
            IS_LONG_OVERDUE,
        ),
        (
            "BIZ-008",
            "disputed_pay_apps",
            "Disputed pay applications.",
            "mart.fact_sub_pay_app",
            IS_DISPUTED,
        ),
    )
    return [
        Check(
            check_id,
            name,
            "business_exception",
            description,
            [count_rows_where(table, condition)],
            severity="info",
        )
        for check_id, name, description, table, condition in exceptions
    ]
