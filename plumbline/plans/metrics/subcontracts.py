"""Subcontractor and vendor commitment metrics, including billing and retainage."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame

from plumbline.functions.aggregates import total
from plumbline.functions.dates import days_between
from plumbline.functions.numeric import to_wide_decimal, safe_divide
from plumbline.operators.frames import select_columns, aggregate_by, zero_if_null
from plumbline.operators.joins import left_join_all, lookup
from plumbline.plans import terms
from plumbline.plans.metrics.finance import get_budget_lines_with_costs
from plumbline.plans.warehouse import Warehouse, table

OVERBILLING_TOLERANCE = Decimal("0.01")
OVER_COMMITMENT_FACTOR = Decimal("1.05")
IS_DISPUTED = "status = 'Disputed'"


@table("metrics", "staging.commitments", "staging.subcontract_pay_apps")
def subcontract_position(wh: Warehouse) -> DataFrame:
    """Compute the billed, paid, retained and disputed amounts and the balance to bill for each subcontract."""
    subcontracts = wh["staging.commitments"].filter("commitment_type = 'Subcontract'")
    subcontract_billing = terms.compute_commitment_billing(
        subcontracts, wh["staging.subcontract_pay_apps"], wh.today
    )
    project_names = aggregate_by(
        wh["staging.projects"], "project_id", project_name="min(project_name)"
    )
    positions = select_columns(
        lookup(subcontract_billing, project_names, "project_id"),
        "commitment_id",
        "project_id",
        "project_name",
        "vendor_std AS vendor_name",
        "cost_code",
        "status",
        "original_amount",
        "approved_changes",
        "committed_total",
        "billed_to_date",
        "paid_to_date",
        "retainage_held",
        "retainage_released",
        "disputed_amount",
        balance_to_bill=to_wide_decimal("committed_total - billed_to_date"),
        pct_billed=safe_divide("billed_to_date", "committed_total"),
        net_payable=to_wide_decimal(
            "billed_to_date - (retainage_held - retainage_released) - paid_to_date"
        ),
        is_overbilled=f"balance_to_bill < -{OVERBILLING_TOLERANCE}",
        oldest_unpaid_days_past_due=days_between("first_unpaid_due", wh.today),
    )
    return terms.with_master_columns(wh, positions, "cost_code", "cost_code_name")


@table("metrics", "staging.commitments")
def commitment_vs_budget(wh: Warehouse) -> DataFrame:
    """Return budget lines with commitments, flagging those where commitments exceed the revised budget by over 5%."""
    join_keys = ["project_id", "cost_code"]
    commitment_totals = aggregate_by(
        wh["staging.commitments"],
        join_keys,
        committed_total=total(terms.COMMITTED_TOTAL),
    )
    budget_lines = select_columns(
        lookup(get_budget_lines_with_costs(wh), commitment_totals, join_keys, "inner"),
        *join_keys,
        "revised_budget",
        "committed_total",
        "actual_cost",
        "estimated_cost_at_completion",
        committed_over_budget=to_wide_decimal("committed_total - revised_budget"),
        is_over_committed=f"committed_total - {OVER_COMMITMENT_FACTOR} * revised_budget > 0",
    )
    return terms.with_master_columns(
        wh, budget_lines, "cost_code", "cost_code_name", "category"
    )


@table("metrics", "staging.subcontract_pay_apps")
def retainage_position(wh: Warehouse) -> DataFrame:
    """Aggregate owner retainage receivable, subcontractor retainage payable and disputed pay applications per project."""
    receivable_aggs = {"retainage_receivable_from_owner": total("retainage_held")}
    payable_aggs = {
        "retainage_payable_to_subs": total(
            "retainage_held - coalesce(retainage_released, 0)"
        ),
        "disputed_applications": f"count_if({IS_DISPUTED})",
        "disputed_gross": total("gross_billed", IS_DISPUTED),
    }
    retainage_dfs = [
        aggregate_by(wh["staging.billings"], "project_id", **receivable_aggs),
        aggregate_by(wh["staging.subcontract_pay_apps"], "project_id", **payable_aggs),
    ]
    projects = left_join_all(
        wh["staging.projects"].select("project_id", "status"),
        retainage_dfs,
        "project_id",
    )
    return zero_if_null(projects, *receivable_aggs, *payable_aggs)
