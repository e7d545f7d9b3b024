"""Project summary table and executive KPIs. These only join and aggregate metrics defined in other modules."""

from __future__ import annotations

from pyspark.sql import DataFrame

from plumbline.functions.aggregates import deterministic_sum, total, sum_or_zero
from plumbline.functions.numeric import safe_divide
from plumbline.operators.frames import combine_single_rows, aggregate_by, zero_if_null
from plumbline.operators.joins import left_join_all, require_unique
from plumbline.plans import terms
from plumbline.plans.metrics.cash import PAYABLE_BALANCES, RECEIVABLE_BALANCES
from plumbline.plans.metrics.curves import compute_schedule_variances
from plumbline.plans.metrics.equipment import NEEDS_REORDER, UTILIZATION
from plumbline.plans.metrics.finance import ACTIVE_BACKLOG, AWARDED_BACKLOG
from plumbline.plans.metrics.procurement import (
    NOT_INVOICED,
    NOT_RECEIVED,
    ON_TIME_RATE,
    OVERPRICED,
    with_match_exceptions,
)
from plumbline.plans.metrics.safety import aggregate_safety_rates
from plumbline.plans.warehouse import Warehouse, table
from plumbline.session import run_concurrently

SUMMARY_COLUMNS = """
    project_id project_name business_unit status project_manager start_date planned_end_date
    original_contract_value approved_co_revenue revised_contract_value original_budget_cost revised_budget_cost
    actual_cost_to_date cost_to_complete estimated_cost_at_completion pct_complete
    bid_margin_pct projected_profit projected_margin_pct margin_fade_pts margin_fade_dollars share_of_fade fade_rank
    earned_revenue billed_to_date retainage_held over_under_billing over_under_pct_of_contract billing_position
    pending_co_count pending_co_revenue pending_co_cost_at_risk oldest_pending_age_days pending_pct_of_contract
    approved_co_count rejected_co_count avg_approval_cycle_days backlog_remaining
    incidents_all recordables_all trir_12m peak_incidents_in_window peak_window_start safety_cluster
    po_ordered_to_date open_order_value po_open_lines po_overdue_lines po_overdue_amount long_lead_open_lines
    delivery_on_time_rate ap_open ap_overdue ap_held ar_open ar_overdue ar_over_90
    planned_pct_complete schedule_variance_pts
""".split()

# Summary columns included only when the corresponding optional exports are available.
OPTIONAL_SUMMARY_COLUMNS = """
    account_name committed_total committed_po retainage_receivable_from_owner retainage_payable_to_subs
    rfis_open rfis_overdue rfi_avg_response_days submittals_pending submittals_late resubmittals
    final_slip_days schedule_status next_milestone next_forecast_date
    equipment_cost equipment_utilization equipment_idle_cost
""".split()

# Per-project metric tables joined into the summary, with renames for columns that would be ambiguous after the join.
_JOB_METRICS = {
    "metrics.safety_by_project": {"is_cluster": "safety_cluster"},
    "metrics.project_procurement": {
        "open_lines": "po_open_lines",
        "overdue_open_lines": "po_overdue_lines",
        "overdue_open_amount": "po_overdue_amount",
        "on_time_rate": "delivery_on_time_rate",
    },
    "metrics.retainage_position": {},
    "metrics.rfi_by_project": {"avg_response_days": "rfi_avg_response_days"},
    "metrics.submittal_by_project": {},
    "metrics.schedule_by_project": {},
    "metrics.equipment_by_project": {
        "usage_cost": "equipment_cost",
        "utilization": "equipment_utilization",
        "rented_idle_cost": "equipment_idle_cost",
    },
}
_ZERO_FILL_COLUMNS = (
    *PAYABLE_BALANCES,
    *RECEIVABLE_BALANCES,
    "rfis_open",
    "rfis_overdue",
    "submittals_pending",
    "submittals_late",
    "resubmittals",
    "equipment_cost",
    "equipment_idle_cost",
)

# KPIs that optional exports add to `operations_kpis`, aggregated over active projects or company-wide.
_ACTIVE_JOB_KPIS = {
    "metrics.retainage_position": {
        "retainage_payable": total("retainage_payable_to_subs")
    },
    "metrics.schedule_by_project": {
        "jobs_late": "count_if(schedule_status = 'Late')",
        "jobs_at_risk": "count_if(schedule_status = 'At risk')",
    },
    "metrics.rfi_by_project": {"rfis_overdue": "coalesce(sum(rfis_overdue), 0)"},
    "metrics.submittal_by_project": {
        "submittals_late": "coalesce(sum(submittals_late), 0)"
    },
}
_COMPANY_KPIS = {
    "metrics.inventory_status": {
        "items_below_reorder": f"count_if({NEEDS_REORDER})",
        "items_stockout_risk": "count_if(stockout_risk)",
        "inventory_value": deterministic_sum("stock_value"),
    },
    "metrics.equipment_by_unit": {
        "equipment_utilization": UTILIZATION,
        "rented_idle_cost": sum_or_zero("rented_idle_cost"),
    },
}


def compute_job_metrics(wh: Warehouse) -> DataFrame:
    """Return one row per budgeted project with all metrics that do not depend on other projects."""
    wh.fetch(
        wh.names("metrics.project_position", "metrics.*_open_items", *_JOB_METRICS)
    )
    projects = terms.with_manager(wh, compute_schedule_variances(wh))
    metric_dfs = [
        *(
            wh[name].drop("status").withColumnsRenamed(_JOB_METRICS[name])
            for name in wh.names(*_JOB_METRICS)
        ),
        aggregate_by(wh["metrics.ap_open_items"], "project_id", **PAYABLE_BALANCES),
        aggregate_by(wh["metrics.ar_open_items"], "project_id", **RECEIVABLE_BALANCES),
    ]
    joined = left_join_all(
        terms.with_master_columns(wh, projects, "account_id", "account_name"),
        metric_dfs,
        "project_id",
    )
    return zero_if_null(
        joined, *(column for column in _ZERO_FILL_COLUMNS if column in joined.columns)
    )


@table("metrics")
def project_summary(wh: Warehouse) -> DataFrame:
    """Summarise margin, billing, change orders, safety, procurement, cash and schedule in one row per budgeted project."""
    project_metrics, margins = run_concurrently(
        wh.spark, lambda: compute_job_metrics(wh), lambda: wh["metrics.project_margin"]
    )
    summary = left_join_all(
        project_metrics,
        [margins.select("project_id", "share_of_fade", "fade_rank")],
        "project_id",
    )
    optional_columns = [
        column for column in OPTIONAL_SUMMARY_COLUMNS if column in summary.columns
    ]
    return require_unique(
        summary.select(*SUMMARY_COLUMNS, *optional_columns), "project_id"
    )


@table("metrics")
def portfolio_kpis(wh: Warehouse) -> DataFrame:
    """Return one row of margin, fade, change order, billing, backlog, sales and safety KPIs, with ratios from totals."""
    wh.fetch(
        f"metrics.{name}"
        for name in (
            "project_margin",
            "backlog",
            "win_rate_by_unit",
            "safety_by_project",
        )
    )
    billing_variance = "over_under_billing"
    project_kpis = aggregate_by(
        wh["metrics.project_position"].filter(terms.IS_ACTIVE),
        active_jobs="count(*)",
        active_contract_value=total("revised_contract_value"),
        portfolio_projected_margin=safe_divide(
            "sum(projected_profit)", "sum(revised_contract_value)"
        ),
        portfolio_bid_margin=safe_divide(
            "sum(bid_margin * original_contract_value)", "sum(original_contract_value)"
        ),
        pending_co_revenue=total("pending_co_revenue"),
        pending_co_cost_at_risk=total("pending_co_cost_at_risk"),
        pending_co_count="sum(pending_co_count)",
        jobs_with_fade="count_if(margin_fade_pts > 0)",
        gross_overbilling=deterministic_sum(
            billing_variance, f"{billing_variance} > 0"
        ),
        gross_underbilling=deterministic_sum(
            billing_variance, f"{billing_variance} < 0"
        ),
        net_over_under_billing=deterministic_sum(billing_variance),
        retainage_receivable=total("retainage_held"),
    )
    fade_kpis = aggregate_by(
        wh["metrics.project_margin"],
        top3_share_of_fade=deterministic_sum("share_of_fade", "fade_rank <= 3"),
    )
    backlog_kpis = aggregate_by(
        wh["metrics.backlog"],
        total_backlog=deterministic_sum("backlog_amount"),
        backlog_active=deterministic_sum(
            "backlog_amount", f"backlog_source = '{ACTIVE_BACKLOG}'"
        ),
        backlog_awarded=deterministic_sum(
            "backlog_amount", f"backlog_source = '{AWARDED_BACKLOG}'"
        ),
    )
    sales_kpis = aggregate_by(
        wh["metrics.win_rate_by_unit"],
        weighted_open_amount=total("weighted_open_amount", scale=4),
        open_amount=total("open_amount"),
        open_count="sum(open_count)",
        won_count="sum(won_count)",
        lost_count="sum(lost_count)",
        win_rate=safe_divide("sum(won_count)", "sum(won_count + lost_count)"),
    )
    safety_kpis = aggregate_safety_rates(wh["metrics.safety_by_project"])
    return combine_single_rows(
        project_kpis, fade_kpis, backlog_kpis, sales_kpis, safety_kpis
    ).selectExpr(
        f"{wh.today} AS as_of_date",
        "active_jobs",
        "active_contract_value",
        "portfolio_projected_margin",
        "portfolio_bid_margin",
        "pending_co_revenue",
        "pending_co_cost_at_risk",
        "pending_co_count",
        "jobs_with_fade",
        "top3_share_of_fade",
        "gross_overbilling",
        "gross_underbilling",
        "net_over_under_billing",
        "retainage_receivable",
        *backlog_kpis.columns,
        *sales_kpis.columns,
        f"{safe_divide('weighted_open_amount', 'total_backlog')} AS backlog_coverage",
        "incidents_all",
        "recordables_all",
        "trir_all",
        "trir_12m",
    )


@table("metrics")
def operations_kpis(wh: Warehouse) -> DataFrame:
    """Return one row of open order, delivery, match exception, payable and receivable KPIs, plus field KPIs if available."""
    wh.fetch(
        wh.names(
            "metrics.po_line_status",
            "metrics.*_open_items",
            *_ACTIVE_JOB_KPIS,
            *_COMPANY_KPIS,
        )
    )
    po_kpis = aggregate_by(
        with_match_exceptions(wh["metrics.po_line_status"]),
        open_po_value=total("ordered_amount", "is_open"),
        open_po_lines="count_if(is_open)",
        overdue_po_lines="count_if(is_overdue_open)",
        overdue_po_amount=sum_or_zero("ordered_amount", "is_overdue_open"),
        on_time_delivery_rate=ON_TIME_RATE,
        long_lead_overdue="count_if(is_overdue_open AND is_long_lead)",
        received_not_invoiced_count=f"count_if(exception_type = '{NOT_INVOICED}')",
        received_not_invoiced_amount=sum_or_zero(
            "exception_amount", f"exception_type = '{NOT_INVOICED}'"
        ),
        invoiced_not_received_count=f"count_if(exception_type = '{NOT_RECEIVED}')",
        invoiced_not_received_amount=sum_or_zero(
            "exception_amount", f"exception_type = '{NOT_RECEIVED}'"
        ),
        price_exception_count=f"count_if(exception_type = '{OVERPRICED}')",
    )
    kpi_dfs = [
        po_kpis,
        aggregate_by(wh["metrics.ap_open_items"], **PAYABLE_BALANCES),
        aggregate_by(wh["metrics.ar_open_items"], **RECEIVABLE_BALANCES),
    ]
    active_projects = wh["staging.projects"].filter(terms.IS_ACTIVE)
    for name in wh.names(*_ACTIVE_JOB_KPIS):
        kpi_dfs.append(
            aggregate_by(
                wh[name].join(active_projects, "project_id", "left_semi"),
                **_ACTIVE_JOB_KPIS[name],
            )
        )
    for name in wh.names(*_COMPANY_KPIS):
        kpi_dfs.append(aggregate_by(wh[name], **_COMPANY_KPIS[name]))
    return combine_single_rows(*kpi_dfs).selectExpr(f"{wh.today} AS as_of_date", "*")


@table("metrics")
def people(wh: Warehouse) -> DataFrame:
    """Return the distinct managers of budgeted projects in each business unit, for filtering projects by manager."""
    projects = terms.with_manager(wh, wh["metrics.project_position"])
    return projects.select("business_unit", "project_manager").distinct()


@table("metrics")
def bu_leads(wh: Warehouse) -> DataFrame:
    """Return the lead of each business unit."""
    return (
        wh["staging.employees"]
        .filter("role = 'Business Unit Lead'")
        .select("business_unit", "full_name")
    )
