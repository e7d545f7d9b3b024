"""The star schema: dimensions with dense surrogate keys, and the fact tables that reference them.

Keys are resolved by outer joins on unique natural keys, so lookups never drop or duplicate a staged row.
Unmatched keys are null and are reported by the data quality checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions.aggregates import value_if, total
from plumbline.functions.dates import date_key, date_literal, week_ending
from plumbline.operators.frames import (
    select_columns,
    with_columns,
    union_by_name,
    aggregate_by,
)
from plumbline.operators.joins import left_join_all, lookup
from plumbline.operators.ranking import add_row_numbers
from plumbline.plans import terms
from plumbline.plans.staging import join_staged_with_jobs
from plumbline.plans.warehouse import Warehouse, table
from plumbline.vocabulary import CONFIDENTIAL_COLUMNS

# Maps each surrogate key to its dimension table and natural key.
DIMENSIONS = {
    "project_key": ("mart.dim_project", "project_id"),
    "employee_key": ("mart.dim_employee", "employee_id"),
    "cost_code_key": ("mart.dim_cost_code", "cost_code"),
    "vendor_key": ("mart.dim_vendor", "vendor_name"),
    "account_key": ("mart.dim_account", "account_id"),
    "equipment_key": ("mart.dim_equipment", "equipment_id"),
}

# These join keys are prone to skew: a few values may account for most rows of a fact table.
_SALTED_KEYS = ("project_key", "vendor_key")

# The fact tables for the two largest exports are partitioned by month (yyyymm) to allow partition pruning.
MONTH_KEY = "month_key"
_MONTH_OF_DATE_KEY = f"int(date_key DIV 100) AS {MONTH_KEY}"

# The measure summed as each fact table's control total in the mart audit.
CONTROL_MEASURES = {
    "fact_cost": "actual_cost",
    "fact_budget": "revised_budget",
    "fact_billing": "gross_billed",
    "fact_change_order": "amount",
    "fact_opportunity": "amount",
    "fact_safety": "days_away",
    "fact_hours": "hours",
    "fact_purchase_order": "ordered_amount",
    "fact_receipt": "received_amount",
    "fact_ap_invoice": "amount",
    "fact_commitment": "committed_total",
    "fact_sub_pay_app": "gross_billed",
    "fact_equipment_usage": "usage_cost",
    "fact_inventory": "on_hand_qty",
}


def _get_surrogate_key_table(key: str) -> str:
    """Return the lookup table for a surrogate key. `keys.projects` lets facts build without waiting for `dim_project`."""
    return "keys.projects" if key == "project_key" else DIMENSIONS[key][0]


def _with_surrogate_key(
    wh: Warehouse,
    df: DataFrame,
    key: str,
    join_key: str,
    alias: str | None = None,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Add the surrogate `key` by looking up `join_key` in its dimension, optionally renaming it to `alias`."""
    lookup_df = select_columns(
        wh[_get_surrogate_key_table(key)],
        **{join_key: DIMENSIONS[key][1], alias or key: key},
    )
    # Five-digit cost codes are capped at 100,000 rows, so are safe to broadcast; other dimensions grow with the data.
    lookup_df = F.broadcast(lookup_df) if key == "cost_code_key" else lookup_df
    return lookup(
        df, lookup_df, join_key, salted=key in _SALTED_KEYS, key_source=key_source
    )


def _with_surrogate_keys(
    wh: Warehouse, df: DataFrame, *keys: str, made_from: DataFrame | None = None
) -> DataFrame:
    """Add surrogate keys to staged rows, joining on `vendor_std` for vendors and on the natural key otherwise.

    A materialized staging layer is cheap to scan twice, so in that case hot keys are detected from `df`, or from
    `made_from` if given. Only the dimension rows for those keys are replicated for the salted join.
    """
    wh.fetch(map(_get_surrogate_key_table, keys))
    key_source = (
        None
        if wh.is_lazy("staging.projects")
        else df if made_from is None else made_from
    )
    for key in keys:
        join_key = "vendor_std" if key == "vendor_key" else DIMENSIONS[key][1]
        df = _with_surrogate_key(
            wh,
            df,
            key,
            join_key,
            key_source=key_source if key in _SALTED_KEYS else None,
        )
    return df


def _assign_surrogate_keys(natural_keys_df: DataFrame, output_column: str) -> DataFrame:
    """Number the distinct non-null values of a single-column DataFrame in ascending order as `output_column`."""
    return add_row_numbers(
        natural_keys_df.dropna().distinct(), natural_keys_df.columns, output_column
    )


@table("mart")
def dim_date(wh: Warehouse) -> DataFrame:
    """One row per day of the reporting calendar, extended to cover every project from start to planned end."""
    date_range_df = aggregate_by(
        wh["staging.projects"],
        first_day=f"least(min(start_date), {date_literal(wh.params.calendar_start)})",
        last_day=f"greatest(max(planned_end_date), {date_literal(wh.params.calendar_end)})",
    )
    return select_columns(
        select_columns(date_range_df, date="explode(sequence(first_day, last_day))"),
        date_key=date_key("date"),
        date="date",
        year="year(date)",
        quarter="quarter(date)",
        month="month(date)",
        month_name="date_format(date, 'MMMM')",
        year_month="left(string(date), 7)",
        week_ending=week_ending("date"),
        is_month_end="date = last_day(date)",
        is_past_as_of=f"date <= {wh.today}",
    )


@table("mart")
def dim_employee(wh: Warehouse) -> DataFrame:
    """One row per employee, excluding pay rate and email."""
    return add_row_numbers(
        wh["staging.employees"].drop(*CONFIDENTIAL_COLUMNS),
        ["employee_id"],
        "employee_key",
    )


@table("keys")
def projects(wh: Warehouse) -> DataFrame:
    """Staged jobs with their surrogate key."""
    return add_row_numbers(wh["staging.projects"], ["project_id"], "project_key")


@table("mart")
def dim_project(wh: Warehouse) -> DataFrame:
    """One row per job, with its manager, bid cost and bid margin (the baseline for margin fade)."""
    jobs_df, _ = wh.fetch(["keys.projects", "mart.dim_employee"]).values()
    bid_costs_df = aggregate_by(
        wh["staging.budget_lines"],
        "project_id",
        original_budget_cost=total("original_budget"),
    )
    df = _with_surrogate_key(
        wh,
        left_join_all(jobs_df, [bid_costs_df], "project_id"),
        "employee_key",
        "pm_employee_id",
        "pm_employee_key",
    )
    optional_keys = ["account_key"] if "mart.dim_account" in wh else []
    return _with_surrogate_keys(wh, df, *optional_keys).selectExpr(
        "project_key",
        "project_id",
        "project_name",
        "business_unit",
        "account_id",
        "pm_employee_key",
        "start_date",
        "planned_end_date",
        "status",
        "original_contract_value",
        "original_budget_cost",
        f"double({terms.BID_MARGIN}) AS original_margin_pct",
        "opportunity_id",
        *optional_keys,
    )


@table("mart")
def dim_cost_code(wh: Warehouse) -> DataFrame:
    """One row per cost code in the cost chart."""
    codes_df = _assign_surrogate_keys(wh["staging.cost_chart"], "cost_code_key")
    return terms.with_master_columns(
        wh, codes_df, "cost_code", "cost_code_name", "category", "division"
    )


@table("mart")
def dim_vendor(wh: Warehouse) -> DataFrame:
    """One row per canonical vendor, including those in the vendor master if it is available."""
    name_dfs = [select_columns(wh["staging.vendor_map"], vendor_name="vendor_std")]
    if "staging.vendors" in wh:
        name_dfs.append(wh["staging.vendors"].select("vendor_name"))
    vendors_df = _assign_surrogate_keys(union_by_name(name_dfs), "vendor_key")
    return terms.with_master_columns(
        wh,
        vendors_df,
        "vendor_name",
        "vendor_id",
        "vendor_type",
        "trade",
        "payment_terms_days",
    )


@table("mart", "staging.accounts")
def dim_account(wh: Warehouse) -> DataFrame:
    """One row per account (project owner or prospect)."""
    accounts_df = _assign_surrogate_keys(
        wh["staging.accounts"].select("account_id"), "account_key"
    )
    return terms.with_master_columns(
        wh, accounts_df, "account_id", "account_name", "segment", "region"
    )


@table("mart", "staging.equipment")
def dim_equipment(wh: Warehouse) -> DataFrame:
    """One row per owned or rented equipment unit."""
    equipment_df = _assign_surrogate_keys(
        wh["staging.equipment"].select("equipment_id"), "equipment_key"
    )
    return terms.with_master_columns(
        wh,
        equipment_df,
        "equipment_id",
        "equipment_name",
        "category",
        "ownership",
        "daily_rate",
    )


@table("mart", partition_by=(MONTH_KEY,))
def fact_cost(wh: Warehouse) -> DataFrame:
    """One row per clean cost posting."""
    jobs_df, _ = wh.fetch(["keys.projects", "mart.dim_cost_code"]).values()
    costs_df = join_staged_with_jobs(
        wh, "actual_costs", jobs_df.select("project_id", "project_key")
    )
    return _with_surrogate_keys(wh, costs_df, "cost_code_key").selectExpr(
        "project_key",
        "cost_code_key",
        f"{date_key('period')} AS date_key",
        "cost_id",
        "amount AS actual_cost",
        "vendor_std",
        "source_system",
        "is_credit_memo",
        _MONTH_OF_DATE_KEY,
    )


@table("mart")
def fact_budget(wh: Warehouse) -> DataFrame:
    """One row per budget line that references a known job and cost code."""
    keys = ["project_key", "cost_code_key"]
    budget_lines_df = _with_surrogate_keys(
        wh, wh["staging.budget_lines"], *keys
    ).dropna(subset=keys)
    return budget_lines_df.select(
        *keys,
        "original_budget",
        "approved_co_budget",
        "revised_budget",
        "estimate_to_complete",
    )


@table("mart")
def fact_billing(wh: Warehouse) -> DataFrame:
    """One row per pay application to an owner, with its amount net of retainage."""
    return _with_surrogate_keys(wh, wh["staging.billings"], "project_key").selectExpr(
        "project_key",
        f"{date_key('period_end')} AS date_key",
        "billing_id",
        "invoice_no",
        "pay_app_no",
        "gross_billed",
        "retainage_held",
        f"{terms.NET_OF_RETAINAGE} AS net_billed",
        "status",
        "submitted_date",
        "due_date",
        "paid_date",
    )


@table("mart")
def fact_change_order(wh: Warehouse) -> DataFrame:
    """One row per change order, with days pending and days to decision."""
    return select_columns(
        _with_surrogate_keys(wh, wh["staging.change_orders"], "project_key"),
        "project_key",
        "project_id",
        "change_order_id",
        "co_number",
        *(
            f"{date_key(column)} AS {column}_key"
            for column in ("submitted_date", "decision_date")
        ),
        "submitted_date",
        "decision_date",
        "status",
        "amount",
        "estimated_cost",
        "reason",
        "description",
        **terms.change_order_days(wh.today),
    )


@table("mart")
def fact_opportunity(wh: Warehouse) -> DataFrame:
    """One row per sales opportunity, with the resulting job. Dates outside the reporting calendar get a null key."""
    won_jobs_df = aggregate_by(
        wh["keys.projects"], "opportunity_id", project_key="min(project_key)"
    )
    opportunities_df = lookup(
        wh["staging.opportunities"], won_jobs_df, "opportunity_id"
    )
    optional_columns = []
    if "mart.dim_account" in wh:
        opportunities_df = _with_surrogate_keys(wh, opportunities_df, "account_key")
        optional_columns += ["account_key"]
    if "staging.bids" in wh:
        opportunities_df = lookup(
            opportunities_df,
            terms.get_latest_bids(wh["staging.bids"]),
            "opportunity_id",
        )
        optional_columns += ["bid_amount", "bid_margin_pct"]
    in_calendar = f"BETWEEN {date_literal(wh.params.calendar_start)} AND {date_literal(wh.params.calendar_end)}"
    date_columns = ("created_date", "expected_close_date", "closed_date")
    return opportunities_df.selectExpr(
        "opportunity_id",
        "account_id",
        "project_key",
        *(
            f"{value_if(date_key(column), f'{column} {in_calendar}')} AS {column}_key"
            for column in date_columns
        ),
        "opportunity_name",
        "business_unit",
        "stage",
        "amount",
        "probability",
        f"{terms.WEIGHTED_AMOUNT} AS weighted_amount",
        f"{terms.IS_OPEN_DEAL} AS is_open",
        "stage = 'Won' AS is_won",
        "stage = 'Lost' AS is_lost",
        "is_won AND project_key IS NULL AS is_awarded_unstarted",
        "owner",
        "lead_source",
        *optional_columns,
    )


@table("mart")
def fact_safety(wh: Warehouse) -> DataFrame:
    """One row per dated incident; the employee is optional."""
    return _with_surrogate_keys(
        wh, terms.get_dated_incidents(wh), "project_key", "employee_key"
    ).selectExpr(
        "project_key",
        "project_id",
        f"{date_key('incident_date')} AS date_key",
        "incident_date",
        "employee_key",
        "incident_id",
        "incident_type",
        "cause_category",
        "severity",
        "recordable_flag",
        "days_away",
        "description",
    )


@table("mart", partition_by=(MONTH_KEY,))
def fact_hours(wh: Warehouse) -> DataFrame:
    """Hours and distinct workers per job and week. Timecards are aggregated before the surrogate key lookup."""
    weekly_hours_df = aggregate_by(
        terms.get_dated_timecards(wh),
        ["project_id", "week_ending"],
        hours=total(terms.HOURS_WORKED, scale=1),
        worker_count="count(DISTINCT employee_id)",
    )
    return _with_surrogate_keys(
        wh, weekly_hours_df, "project_key", made_from=wh["staging.timecards"]
    ).selectExpr(
        "project_key",
        f"{date_key('week_ending')} AS date_key",
        "hours",
        "worker_count",
        _MONTH_OF_DATE_KEY,
    )


@table("mart")
def fact_purchase_order(wh: Warehouse) -> DataFrame:
    """One row per purchase order line."""
    keys = ("project_key", "cost_code_key", "vendor_key")
    return _with_surrogate_keys(wh, wh["staging.purchase_orders"], *keys).select(
        "po_line_id",
        *keys,
        "po_number",
        "commitment_id",
        "item_description",
        "uom",
        "quantity",
        "unit_price",
        "ordered_amount",
        "order_date",
        "promised_date",
        "ship_date",
        "received_date",
        "status",
        "is_long_lead",
    )


@table("mart")
def fact_receipt(wh: Warehouse) -> DataFrame:
    """One row per dated receipt against a purchase order line."""
    return terms.get_dated_receipts(wh).selectExpr(
        "receipt_id",
        "po_line_id",
        f"{date_key('receipt_date')} AS receipt_date_key",
        "received_qty",
        "received_amount",
        "condition",
    )


@table("mart")
def fact_ap_invoice(wh: Warehouse) -> DataFrame:
    """One row per vendor invoice."""
    return _with_surrogate_keys(
        wh, wh["staging.ap_invoices"], "project_key", "vendor_key"
    ).select(
        "invoice_id",
        "project_key",
        "vendor_key",
        "po_line_id",
        "invoice_no",
        "invoice_date",
        "due_date",
        "amount",
        "paid_date",
        "status",
    )


@table("mart", "staging.commitments", "staging.subcontract_pay_apps")
def fact_commitment(wh: Warehouse) -> DataFrame:
    """One row per subcontract or purchase agreement, with amounts billed and paid to date."""
    keys = ("project_key", "cost_code_key", "vendor_key")
    commitments_df = terms.compute_commitment_billing(
        wh["staging.commitments"], wh["staging.subcontract_pay_apps"], wh.today
    )
    return _with_surrogate_keys(wh, commitments_df, *keys).select(
        "commitment_id",
        *keys,
        "commitment_type",
        "status",
        "executed_date",
        "original_amount",
        "approved_changes",
        "committed_total",
        "billed_to_date",
        "paid_to_date",
        "retainage_held",
        "retainage_released",
        "disputed_amount",
    )


@table("mart", "staging.subcontract_pay_apps")
def fact_sub_pay_app(wh: Warehouse) -> DataFrame:
    """One row per pay application from a subcontractor."""
    keyed_df = _with_surrogate_keys(
        wh, wh["staging.subcontract_pay_apps"], "project_key", "vendor_key"
    )
    pay_apps_df = with_columns(
        keyed_df,
        period_end_date_key=date_key("period_end"),
        net_due=terms.NET_OF_RETAINAGE,
    )
    return pay_apps_df.drop("project_id", "vendor_std", "cost_code", "period_end")


@table("mart", "staging.equipment", "staging.equipment_usage")
def fact_equipment_usage(wh: Warehouse) -> DataFrame:
    """One row per equipment unit, job and month."""
    usage_df = wh["staging.equipment_usage"].filter("month_end IS NOT NULL")
    return _with_surrogate_keys(
        wh, usage_df, "equipment_key", "project_key"
    ).selectExpr(
        "usage_id",
        "equipment_key",
        "project_key",
        f"{date_key('month_end')} AS month_end_date_key",
        "days_used",
        "standby_days",
        "usage_cost",
    )


@table("mart", "staging.inventory_items")
def fact_inventory(wh: Warehouse) -> DataFrame:
    """One row per inventory item as of the stock count date; the preferred vendor is optional."""
    items_df = wh["staging.inventory_items"]
    key_source = None if wh.is_lazy("staging.inventory_items") else items_df
    keyed_df = _with_surrogate_key(
        wh,
        items_df,
        "vendor_key",
        "preferred_vendor_std",
        "preferred_vendor_key",
        key_source,
    )
    return keyed_df.drop("preferred_vendor_std")


def _build_job_log_fact(wh: Warehouse, export: str) -> DataFrame:
    entries_df = wh[f"staging.{export}"]
    detail_columns = [column for column in entries_df.columns if column != "project_id"]
    return _with_surrogate_keys(wh, entries_df, "project_key").select(
        "project_key", *detail_columns
    )


@table("mart", "staging.rfis")
def fact_rfi(wh: Warehouse) -> DataFrame:
    """One row per request for information."""
    return _build_job_log_fact(wh, "rfis")


@table("mart", "staging.submittals")
def fact_submittal(wh: Warehouse) -> DataFrame:
    """One row per submittal."""
    return _build_job_log_fact(wh, "submittals")


@table("mart", "staging.schedule_milestones")
def fact_milestone(wh: Warehouse) -> DataFrame:
    """One row per schedule milestone."""
    return _build_job_log_fact(wh, "schedule_milestones")
