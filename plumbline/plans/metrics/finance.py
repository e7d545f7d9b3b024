"""Project financial metrics: progress, margin, billing, change orders and backlog."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame

from plumbline.functions import Sql
from plumbline.functions.aggregates import value_if, rounded_mean, total
from plumbline.functions.labels import case_label
from plumbline.functions.numeric import (
    to_wide_decimal,
    compare_ratio,
    exact_difference,
    with_double_fallback,
    exact_product,
    safe_divide,
    rounded_ratio,
)
from plumbline.operators.frames import (
    select_columns,
    with_columns,
    union_by_name,
    aggregate_by,
    zero_if_null,
)
from plumbline.operators.joins import left_join_all, lookup
from plumbline.operators.ranking import rank_descending, add_share_of_total
from plumbline.plans import terms
from plumbline.plans.terms import IS_ACTIVE
from plumbline.plans.warehouse import Warehouse, table

ACTIVE_BACKLOG = "Active project"
AWARDED_BACKLOG = "Awarded, not started"

# Percent complete uses the cost-to-cost method: earned_cost / estimated_cost_at_completion. Derived metrics
# defer the division so that signs, threshold comparisons and rounding are exact.
_ESTIMATE = "estimated_cost_at_completion"
_CONTRACT = "revised_contract_value"
_BILLING_AMOUNTS = ("billed_to_date", "earned_cost", _ESTIMATE, _CONTRACT)


def compare_billing_share(operator: str, threshold: Decimal) -> Sql:
    """Build a `project_position` predicate comparing over/under-billing as a share of contract value to `threshold`."""

    def build_predicate(billed: Sql, earned: Sql, estimate: Sql, contract: Sql) -> Sql:
        numerator = exact_difference(
            exact_product(billed, estimate), exact_product(earned, contract)
        )
        return compare_ratio(
            numerator, exact_product(contract, estimate), operator, threshold
        )

    return with_double_fallback(build_predicate, *_BILLING_AMOUNTS)


def _over_billing(billed: Sql, earned: Sql, estimate: Sql, contract: Sql) -> Sql:
    return safe_divide(
        exact_difference(
            exact_product(billed, estimate), exact_product(earned, contract)
        ),
        estimate,
    )


def _percentage_points(part: Sql, whole: Sql) -> Sql:
    return rounded_ratio(exact_product(100, part), whole, 2)


@table("metrics")
def change_order_detail(wh: Warehouse) -> DataFrame:
    """Return all change orders with days pending and days to decision, for drill-down."""
    return select_columns(
        wh["staging.change_orders"],
        "project_id",
        "change_order_id",
        "co_number",
        "submitted_date",
        "decision_date",
        "status",
        "amount",
        "estimated_cost",
        "reason",
        "description",
        **terms.change_order_days(wh.today),
    )


@table("metrics")
def cost_by_period(wh: Warehouse) -> DataFrame:
    """Aggregate cost by project and period.

    Materialising this table lets `project_position` and both curves avoid a full scan of cost postings.
    """
    return aggregate_by(
        wh["staging.actual_costs"], ["project_id", "period"], amount="sum(amount)"
    )


def _compute_project_totals(wh: Warehouse) -> DataFrame:
    """Join each budgeted project to its budget, cost, change order and billing totals."""
    cost_source = (
        "staging.actual_costs"
        if wh.is_lazy("metrics.cost_by_period")
        else "metrics.cost_by_period"
    )
    wh.fetch([cost_source, "metrics.change_order_detail", "staging.billings"])
    budgets = aggregate_by(
        wh["staging.budget_lines"],
        "project_id",
        original_budget_cost=total("original_budget"),
        approved_co_budget=total("approved_co_budget"),
        revised_budget_cost=total("revised_budget"),
        cost_to_complete=total("estimate_to_complete"),
    )
    is_pending = "status = 'Pending'"
    is_approved = "status = 'Approved'"
    change_order_aggs = {
        "pending_co_count": f"count_if({is_pending})",
        "pending_co_revenue": total("amount", is_pending),
        "pending_co_cost_at_risk": total("estimated_cost", is_pending),
        "approved_co_count": f"count_if({is_approved})",
        "approved_co_revenue": total("amount", is_approved),
        "rejected_co_count": "count_if(status = 'Rejected')",
    }
    change_orders = aggregate_by(
        wh["metrics.change_order_detail"],
        "project_id",
        **change_order_aggs,
        oldest_pending_age_days="max(age_days)",
        avg_pending_age_days=rounded_mean("age_days", 0),
        avg_approval_cycle_days=rounded_mean("cycle_days", 1),
    )
    costs = aggregate_by(
        wh[cost_source], "project_id", actual_cost_to_date=total("amount")
    )
    billing_aggs = {
        "billed_to_date": total("gross_billed"),
        "retainage_held": total("retainage_held"),
    }
    billings = aggregate_by(wh["staging.billings"], "project_id", **billing_aggs)
    joined = left_join_all(
        wh["staging.projects"].join(budgets, "project_id"),
        [costs, change_orders, billings],
        "project_id",
    )
    return zero_if_null(
        joined, "actual_cost_to_date", *change_order_aggs, *billing_aggs
    )


@table("metrics")
def project_position(wh: Warehouse) -> DataFrame:
    """Build the wide financial table, one row per budgeted project, that narrower financial metrics select from.

    Spark eliminates joins whose columns are unused downstream, so each metric scans only the exports it needs.
    """
    forecast = select_columns(
        _compute_project_totals(wh),
        "*",
        estimated_cost_at_completion=to_wide_decimal(
            "actual_cost_to_date + cost_to_complete"
        ),
        revised_contract_value=to_wide_decimal(
            "original_contract_value + approved_co_revenue"
        ),
        projected_profit=to_wide_decimal(f"{_CONTRACT} - {_ESTIMATE}"),
        earned_cost=value_if(
            f"least(actual_cost_to_date, {_ESTIMATE})", f"{_ESTIMATE} > 0"
        ),
        bid_margin=terms.BID_MARGIN,
        profit_lost=value_if(
            exact_difference(
                exact_product("bid_margin", _CONTRACT), "projected_profit"
            ),
            f"{_CONTRACT} <> 0",
        ),
    )
    threshold = wh.params.billing_threshold
    unearned_revenue = (
        f"double({_CONTRACT}) * {safe_divide(f'{_ESTIMATE} - earned_cost', _ESTIMATE)}"
    )
    return select_columns(
        forecast,
        "*",
        pct_complete=safe_divide("earned_cost", _ESTIMATE),
        bid_margin_pct="double(bid_margin)",
        projected_margin_pct=safe_divide("projected_profit", _CONTRACT),
        margin_fade_pts=with_double_fallback(
            _percentage_points, "profit_lost", _CONTRACT
        ),
        margin_fade_dollars="double(profit_lost)",
        earned_revenue=f"pct_complete * double({_CONTRACT})",
        over_under_billing=with_double_fallback(_over_billing, *_BILLING_AMOUNTS),
        over_under_pct_of_contract=safe_divide("over_under_billing", _CONTRACT),
        billing_position=case_label(
            (f"NOT {IS_ACTIVE}", "Closed"),
            (compare_billing_share(">", threshold), "Over-billed"),
            (compare_billing_share("<", -threshold), "Under-billed"),
            otherwise="Balanced",
        ),
        pending_pct_of_contract=safe_divide("pending_co_revenue", _CONTRACT),
        backlog_remaining=f"greatest({value_if(unearned_revenue, IS_ACTIVE)}, 0D)",
    )


@table("metrics")
def project_cost_progress(wh: Warehouse) -> DataFrame:
    """Return percent complete and estimated cost at completion, based on posted costs and the manager's estimates."""
    return wh["metrics.project_position"].select(
        "project_id",
        "project_name",
        "business_unit",
        "status",
        "original_budget_cost",
        "approved_co_budget",
        "revised_budget_cost",
        "actual_cost_to_date",
        "cost_to_complete",
        _ESTIMATE,
        "pct_complete",
    )


@table("metrics")
def project_margin(wh: Warehouse) -> DataFrame:
    """Compare projected and bid margins. Rank active projects by lost profit and add their share of total margin fade."""
    margins = wh["metrics.project_position"].select(
        "project_id",
        "status",
        "original_contract_value",
        "approved_co_revenue",
        _CONTRACT,
        _ESTIMATE,
        "bid_margin_pct",
        "projected_profit",
        "projected_margin_pct",
        "margin_fade_pts",
        "margin_fade_dollars",
        "profit_lost",
    )
    ranked = rank_descending(
        margins, "profit_lost", IS_ACTIVE, "project_id", "fade_rank"
    )
    # Margin fade is profit_lost / contract value, so a negative contract value flips its sign relative to profit_lost.
    has_margin_fade = f"{IS_ACTIVE} AND sign(profit_lost) * sign({_CONTRACT}) > 0"
    with_fade_share = add_share_of_total(
        ranked, "profit_lost", has_margin_fade, "share_of_fade"
    )
    return with_fade_share.select(*margins.columns[:-1], "share_of_fade", "fade_rank")


@table("metrics")
def project_wip(wh: Warehouse) -> DataFrame:
    """Return the work-in-progress (WIP) report, comparing earned and billed revenue."""
    return wh["metrics.project_position"].select(
        "project_id",
        "status",
        _CONTRACT,
        "pct_complete",
        "earned_revenue",
        "billed_to_date",
        "retainage_held",
        "over_under_billing",
        "over_under_pct_of_contract",
        "billing_position",
    )


@table("metrics")
def change_order_exposure(wh: Warehouse) -> DataFrame:
    """Return pending change order revenue, cost at risk and age per project, with average approval cycle time."""
    return wh["metrics.project_position"].select(
        "project_id",
        "pending_co_count",
        "pending_co_revenue",
        "pending_co_cost_at_risk",
        "oldest_pending_age_days",
        "avg_pending_age_days",
        "pending_pct_of_contract",
        "approved_co_count",
        "approved_co_revenue",
        "rejected_co_count",
        "avg_approval_cycle_days",
    )


@table("metrics")
def backlog(wh: Warehouse) -> DataFrame:
    """Return the backlog: unearned revenue on active projects, plus won opportunities that have no project yet."""
    columns = ("reference_id", "reference_name", "business_unit", "backlog_amount")
    active_projects = wh["metrics.project_position"].filter(IS_ACTIVE)
    started_opportunity_ids = wh["staging.projects"].select("opportunity_id").distinct()
    unstarted_awards = lookup(
        wh["staging.opportunities"].filter("stage = 'Won'"),
        started_opportunity_ids,
        "opportunity_id",
        "left_anti",
    )
    sources = {
        ACTIVE_BACKLOG: active_projects.select(
            "project_id", "project_name", "business_unit", "backlog_remaining"
        ),
        AWARDED_BACKLOG: unstarted_awards.selectExpr(
            "opportunity_id", "opportunity_name", "business_unit", "double(amount)"
        ),
    }
    return union_by_name(
        df.toDF(*columns).selectExpr(f"'{name}' AS backlog_source", "*")
        for name, df in sources.items()
    )


def get_budget_lines_with_costs(wh: Warehouse) -> DataFrame:
    """Return budget lines with a cost code, adding total actual cost per project and code and the cost at completion."""
    join_keys = ["project_id", "cost_code"]
    costs = aggregate_by(
        wh["staging.actual_costs"], join_keys, actual_cost=total("amount")
    )
    budget_lines = zero_if_null(
        lookup(
            wh["staging.budget_lines"].filter("cost_code IS NOT NULL"), costs, join_keys
        ),
        "actual_cost",
    )
    return with_columns(
        budget_lines,
        estimated_cost_at_completion=to_wide_decimal(
            "actual_cost + estimate_to_complete"
        ),
    )


@table("metrics")
def project_cost_by_code(wh: Warehouse) -> DataFrame:
    """Return actual cost and forecast variance by project and cost code. A positive variance means over budget."""
    budget_lines = lookup(
        get_budget_lines_with_costs(wh),
        wh["staging.projects"].select("project_id"),
        "project_id",
        "left_semi",
    )
    variances = select_columns(
        budget_lines,
        "project_id",
        "cost_code",
        "original_budget",
        "revised_budget",
        "actual_cost",
        "estimate_to_complete",
        _ESTIMATE,
        forecast_variance=to_wide_decimal(f"{_ESTIMATE} - revised_budget"),
    )
    return terms.with_master_columns(
        wh, variances, "cost_code", "cost_code_name", "category"
    )
