"""Business definitions shared by the mart and metrics layers, each defined once in terms of staged columns."""

from __future__ import annotations

from pyspark.sql import DataFrame

from plumbline.functions import Sql
from plumbline.functions.aggregates import value_if, total
from plumbline.functions.dates import days_between
from plumbline.functions.labels import is_in
from plumbline.functions.numeric import to_wide_decimal, rounded_ratio
from plumbline.operators.dedupe import first_values
from plumbline.operators.frames import (
    select_columns,
    with_columns,
    aggregate_by,
    zero_if_null,
)
from plumbline.operators.joins import lookup
from plumbline.plans.warehouse import Warehouse
from plumbline.vocabulary import OPEN_ORDER_STATUSES, OPEN_STAGES

IS_ACTIVE = "status = 'Active'"
IS_OPEN_DEAL = is_in("stage", OPEN_STAGES)
IS_OPEN_ORDER = is_in("status", OPEN_ORDER_STATUSES)
IS_RECORDABLE = "recordable_flag = 'Y'"

WEIGHTED_AMOUNT = to_wide_decimal("amount * probability", 4)
NET_OF_RETAINAGE = to_wide_decimal("gross_billed - retainage_held")
HOURS_WORKED = "(regular_hours + overtime_hours)"
COMMITTED_TOTAL = to_wide_decimal("original_amount + approved_changes")
BID_MARGIN = rounded_ratio(
    "original_contract_value - original_budget_cost", "original_contract_value", 4
)

# Maps each join key to its master data table.
_MASTER_TABLES = {
    "account_id": "staging.accounts",
    "cost_code": "staging.cost_codes",
    "vendor_name": "staging.vendors",
    "equipment_id": "staging.equipment",
}


def change_order_days(as_of_date: Sql) -> dict[str, Sql]:
    """Return expressions for the age of pending change orders and the cycle time of decided ones, in days."""
    return {
        "age_days": value_if(
            days_between("submitted_date", as_of_date), "status = 'Pending'"
        ),
        "cycle_days": days_between("submitted_date", "decision_date"),
    }


def get_dated_timecards(wh: Warehouse) -> DataFrame:
    """Return staged timecards with a non-null `week_ending`. Only these count toward hours worked."""
    return wh["staging.timecards"].filter("week_ending IS NOT NULL")


def get_dated_incidents(wh: Warehouse) -> DataFrame:
    """Return staged incident reports with a non-null `incident_date`. Only these count as incidents."""
    return wh["staging.safety_incidents"].filter("incident_date IS NOT NULL")


def get_dated_receipts(wh: Warehouse) -> DataFrame:
    """Return staged receipts with a non-null `receipt_date`. Only these count as deliveries."""
    return wh["staging.po_receipts"].filter("receipt_date IS NOT NULL")


def with_master_columns(
    wh: Warehouse, df: DataFrame, join_key: str, *columns: str
) -> DataFrame:
    """Add `columns` from the master table for `join_key`, if available, deduplicating it to prevent join fan-out."""
    if _MASTER_TABLES[join_key] not in wh:
        return df
    master_df = first_values(wh[_MASTER_TABLES[join_key]], join_key, columns, columns)
    return lookup(df, master_df, join_key).select(*df.columns, *columns)


def with_manager(wh: Warehouse, projects_df: DataFrame) -> DataFrame:
    """Add `project_manager`, the employee name for `pm_employee_id`, or null if there is no match."""
    employees_df = aggregate_by(
        wh["staging.employees"], "employee_id", name="min(full_name)"
    )
    return lookup(
        projects_df,
        employees_df.toDF("pm_employee_id", "project_manager"),
        "pm_employee_id",
    )


def get_latest_bids(bids_df: DataFrame) -> DataFrame:
    """Return each opportunity's bid count and latest bid. A missing margin is derived from the estimated cost."""
    latest_df = aggregate_by(
        bids_df,
        "opportunity_id",
        bid_count="count(*)",
        bid="max(struct(bid_date, bid_id, bid_amount, estimated_cost, bid_margin_pct))",
    )
    implied_margin = rounded_ratio(
        "bid.bid_amount - bid.estimated_cost", "bid.bid_amount", 4
    )
    return select_columns(
        latest_df,
        "opportunity_id",
        "bid_count",
        "bid.bid_id",
        "bid.bid_date",
        "bid.bid_amount",
        bid_margin_pct=f"coalesce(double(bid.bid_margin_pct), double({implied_margin}))",
    )


def compute_commitment_billing(
    commitments_df: DataFrame, pay_apps_df: DataFrame, as_of_date: Sql
) -> DataFrame:
    """Add each commitment's total and the billed, paid, retained and disputed amounts from its pay applications."""
    sum_exprs = {
        "billed_to_date": total("gross_billed"),
        "paid_to_date": total("paid_amount"),
        "retainage_held": total("retainage_held"),
        "retainage_released": total("retainage_released"),
        "disputed_amount": total("gross_billed", "status = 'Disputed'"),
    }
    is_unpaid = f"paid_date IS NULL AND invoice_date <= {as_of_date} AND {is_in('status', ('Approved', 'Disputed'))}"
    billing_df = aggregate_by(
        pay_apps_df,
        "commitment_id",
        **sum_exprs,
        first_unpaid_due=f"min({value_if('due_date', is_unpaid)})",
    )
    return zero_if_null(
        lookup(
            with_columns(commitments_df, committed_total=COMMITTED_TOTAL),
            billing_df,
            "commitment_id",
        ),
        *sum_exprs,
    )
