"""Entry points that build individual warehouse tables from an exports directory, using the default as-of date.

Staging and mart tables are written, along with their related rejects or dimensions, to the warehouse in `out_dir`,
preserving its other tables and as-of date. Without `out_dir`, they go to a new working directory. Metrics are
returned as lazy DataFrames. Use `Warehouse` directly for other dates, or to build several tables in a single pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumbline.functions.parsing import register_sql_functions
from plumbline.plans import Warehouse
from plumbline.plans.marts import MONTH_KEY
from plumbline.plans.staging import ORDER_LINES

# Small aggregates of the two largest exports, materialized because the widest metrics read them more than once.
_JOB_TOTALS = ("metrics.project_position", "metrics.safety_by_project")


def _write_and_read_table(
    spark: SparkSession,
    exports_dir: str,
    out_dir: str | None,
    name: str,
    *companions: str,
) -> DataFrame:
    wh = Warehouse.over(spark, exports_dir).amending(
        name, *companions, "rejects.*", out_dir=out_dir
    )
    df = wh[name]
    wh.commit()
    return df


def parse_raw_values(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Apply the SQL date, money, cost code and vendor parsers to each distinct raw value in the cost export."""
    register_sql_functions(spark)
    return spark.sql(
        """
        SELECT kind, raw_value,
               CASE kind WHEN 'date' THEN string(parse_date(raw_value))
                         WHEN 'money' THEN string(parse_money(raw_value))
                         WHEN 'code' THEN parse_cost_code(raw_value)
                         ELSE vendor_match_key(raw_value) END AS parsed_value,
               occurrences
        FROM (SELECT kind, raw_value, count(*) AS occurrences
              FROM {costs} UNPIVOT INCLUDE NULLS (
                  raw_value FOR kind IN (period AS date, amount AS money, cost_code AS code, vendor_name AS vendor_key))
              GROUP BY kind, raw_value)
        """,
        costs=Warehouse.over(spark, exports_dir)["raw.actual_costs"],
    )


def stage_actual_costs(
    spark: SparkSession, exports_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage cost postings with normalized formats, keeping valid credit memos and quarantining invalid rows."""
    return _write_and_read_table(spark, exports_dir, out_dir, "staging.actual_costs")


def stage_change_orders(
    spark: SparkSession, exports_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage change orders with a normalized status, quarantining orphaned and unparseable rows."""
    return _write_and_read_table(spark, exports_dir, out_dir, "staging.change_orders")


def stage_billings(
    spark: SparkSession, exports_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage owner pay applications, one per invoice, quarantining exact and re-keyed duplicates."""
    return _write_and_read_table(spark, exports_dir, out_dir, "staging.billings")


def stage_timecards(
    spark: SparkSession, exports_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage timecards, quarantining rows with an unknown employee, an unknown project or out-of-range hours."""
    return _write_and_read_table(spark, exports_dir, out_dir, "staging.timecards")


def stage_safety_incidents(
    spark: SparkSession, exports_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage safety incidents, quarantining orphaned and future-dated rows. The employee is optional."""
    return _write_and_read_table(
        spark, exports_dir, out_dir, "staging.safety_incidents"
    )


def stage_opportunities(
    spark: SparkSession, exports_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage opportunities, mapping free-text sales stages to six standard labels and quarantining invalid rows."""
    return _write_and_read_table(spark, exports_dir, out_dir, "staging.opportunities")


def stage_purchase_orders(
    spark: SparkSession, exports_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage purchase order (PO) lines with canonical vendor names, quarantining invalid and duplicate rows."""
    return _write_and_read_table(spark, exports_dir, out_dir, "staging.purchase_orders")


def stage_po_receipts(
    spark: SparkSession, exports_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage receipts that reference a staged PO line, quarantining orphaned, invalid and duplicate rows."""
    return _write_and_read_table(spark, exports_dir, out_dir, "staging.po_receipts")


def stage_ap_invoices(
    spark: SparkSession, exports_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage AP invoices, deduplicated by normalized vendor name and invoice number to prevent duplicate payments."""
    return _write_and_read_table(spark, exports_dir, out_dir, "staging.ap_invoices")


def vendor_map(
    spark: SparkSession, exports_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Map each vendor name variant to its canonical name, chosen by frequency across the source exports."""
    return _write_and_read_table(spark, exports_dir, out_dir, "staging.vendor_map")


def reject_ledger(
    spark: SparkSession, exports_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return all quarantined rows with their reject reason and raw values. Only the written table has `rejected_at`."""
    return _write_and_read_table(
        spark, exports_dir, out_dir, "staging.reject_ledger"
    ).drop("rejected_at")


def dim_date(
    spark: SparkSession, exports_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the date dimension: one row per day, with Saturday week-ending dates and month-end flags."""
    return _write_and_read_table(spark, exports_dir, out_dir, "mart.dim_date")


def dim_employee(
    spark: SparkSession, exports_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the employee dimension with dense surrogate keys, excluding confidential columns."""
    return _write_and_read_table(spark, exports_dir, out_dir, "mart.dim_employee")


def dim_project(
    spark: SparkSession, exports_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the project dimension with surrogate keys, project manager, bid cost and bid margin."""
    return _write_and_read_table(spark, exports_dir, out_dir, "mart.dim_project")


def dim_cost_code(
    spark: SparkSession, exports_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the cost code dimension with surrogate keys."""
    return _write_and_read_table(spark, exports_dir, out_dir, "mart.dim_cost_code")


def dim_vendor(
    spark: SparkSession, exports_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the vendor dimension with canonical names and surrogate keys."""
    return _write_and_read_table(spark, exports_dir, out_dir, "mart.dim_vendor")


def fact_cost(
    spark: SparkSession, exports_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the fact table of valid cost postings, with project, cost code and date keys."""
    return _write_and_read_table(spark, exports_dir, out_dir, "mart.fact_cost").drop(
        MONTH_KEY
    )


def fact_budget(
    spark: SparkSession, exports_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the fact table of budget lines, with project and cost code keys."""
    return _write_and_read_table(spark, exports_dir, out_dir, "mart.fact_budget")


def fact_billing(
    spark: SparkSession, exports_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the fact table of owner pay applications, with amounts net of retainage."""
    return _write_and_read_table(spark, exports_dir, out_dir, "mart.fact_billing")


def fact_change_order(
    spark: SparkSession, exports_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the fact table of change orders, with days pending and days to decision."""
    return _write_and_read_table(spark, exports_dir, out_dir, "mart.fact_change_order")


def fact_opportunity(
    spark: SparkSession, exports_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the fact table of opportunities, with weighted amount, status flags and the resulting project."""
    return _write_and_read_table(spark, exports_dir, out_dir, "mart.fact_opportunity")


def fact_safety(
    spark: SparkSession, exports_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the fact table of dated safety incidents, with a project key and a nullable employee key."""
    return _write_and_read_table(spark, exports_dir, out_dir, "mart.fact_safety")


def fact_hours(
    spark: SparkSession, exports_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the fact table of hours and distinct workers per project and week, used for all incident rates."""
    return _write_and_read_table(spark, exports_dir, out_dir, "mart.fact_hours").drop(
        MONTH_KEY
    )


def fact_purchase_order(
    spark: SparkSession, exports_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the PO line fact table with project, cost code and vendor keys, plus the vendor and cost code dimensions."""
    return _write_and_read_table(
        spark,
        exports_dir,
        out_dir,
        "mart.fact_purchase_order",
        "mart.dim_vendor",
        "mart.dim_cost_code",
    )


def fact_receipt(
    spark: SparkSession, exports_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the fact table of dated receipts against PO lines."""
    return _write_and_read_table(spark, exports_dir, out_dir, "mart.fact_receipt")


def fact_ap_invoice(
    spark: SparkSession, exports_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the fact table of vendor invoices, with project and vendor keys."""
    return _write_and_read_table(spark, exports_dir, out_dir, "mart.fact_ap_invoice")


def reject_summary(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Return quarantined row counts by export and reject reason, in descending order."""
    return Warehouse.over(spark, exports_dir)["ops.reject_summary"]


def project_cost_progress(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Return percent complete and estimated cost at completion for each budgeted project."""
    return Warehouse.over(spark, exports_dir)["metrics.project_cost_progress"]


def project_margin(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Compare projected margin with bid margin, ranking active projects by lost profit."""
    return Warehouse.over(spark, exports_dir)["metrics.project_margin"]


def project_wip(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Compare earned revenue with billings to identify overbilled and underbilled projects."""
    return Warehouse.over(spark, exports_dir)["metrics.project_wip"]


def change_order_exposure(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Return unapproved change order exposure per project: pending revenue, cost at risk, age and approval time."""
    return Warehouse.over(spark, exports_dir)["metrics.change_order_exposure"]


def change_order_detail(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Return all change orders by project, with days pending and days to decision."""
    return Warehouse.over(spark, exports_dir)["metrics.change_order_detail"]


def backlog(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Return the remaining contract value of active projects, plus won opportunities that have no project yet."""
    return Warehouse.over(spark, exports_dir)["metrics.backlog"]


def project_cost_curve(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Return cumulative planned, actual and forecast cost by project and month."""
    return Warehouse.over(spark, exports_dir).storing("metrics.cost_by_period")[
        "metrics.project_cost_curve"
    ]


def project_billing_curve(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Return cumulative cost, billings and earned revenue by project and month."""
    return Warehouse.over(spark, exports_dir).storing("metrics.cost_by_period")[
        "metrics.project_billing_curve"
    ]


def project_cost_by_code(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Return actual cost and projected overruns by project and cost code."""
    return Warehouse.over(spark, exports_dir)["metrics.project_cost_by_code"]


def project_schedule_variance(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Compare actual and planned percent complete for each project."""
    return Warehouse.over(spark, exports_dir)["metrics.project_schedule_variance"]


def project_summary(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Return one wide row per project with margin, billing, safety, procurement, cash and schedule metrics."""
    return Warehouse.over(spark, exports_dir).storing(*_JOB_TOTALS, ORDER_LINES)[
        "metrics.project_summary"
    ]


def portfolio_kpis(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Return a single row of executive KPIs for margin, billing, backlog, sales and safety."""
    return Warehouse.over(spark, exports_dir).storing(*_JOB_TOTALS)[
        "metrics.portfolio_kpis"
    ]


def operations_kpis(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Return a single row of executive KPIs for procurement and cash."""
    return Warehouse.over(spark, exports_dir).storing(ORDER_LINES)[
        "metrics.operations_kpis"
    ]


def po_line_status(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Return each PO line matched to its receipts and invoices."""
    return Warehouse.over(spark, exports_dir).storing(ORDER_LINES)[
        "metrics.po_line_status"
    ]


def vendor_scorecard(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Return volume, on-time delivery, overdue orders, price variance and invoices on hold for each vendor."""
    return Warehouse.over(spark, exports_dir).storing(ORDER_LINES)[
        "metrics.vendor_scorecard"
    ]


def long_lead_watch(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Return open long-lead PO lines with their urgency."""
    return Warehouse.over(spark, exports_dir)["metrics.long_lead_watch"]


def three_way_match_exceptions(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Return PO lines that fail the three-way match of order, receipts and invoices, with the amount at risk."""
    return Warehouse.over(spark, exports_dir).storing(ORDER_LINES)[
        "metrics.three_way_match_exceptions"
    ]


def project_procurement(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Return procurement metrics aggregated by project."""
    return Warehouse.over(spark, exports_dir)["metrics.project_procurement"]


def ap_open_items(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Return unpaid vendor invoices with their aging bucket and hold status."""
    return Warehouse.over(spark, exports_dir)["metrics.ap_open_items"]


def ar_open_items(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Return unpaid owner pay applications, net of retainage, with their aging bucket."""
    return Warehouse.over(spark, exports_dir)["metrics.ar_open_items"]


def aging_summary(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Return open payables and receivables by aging bucket."""
    return Warehouse.over(spark, exports_dir)["metrics.aging_summary"]


def opportunities_by_stage(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Return the sales funnel by business unit and stage."""
    return Warehouse.over(spark, exports_dir)["metrics.opportunities_by_stage"]


def win_rate_by_unit(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Return open opportunities and win rates for each business unit."""
    return Warehouse.over(spark, exports_dir)["metrics.win_rate_by_unit"]


def safety_by_project(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Return recordable incident rates and an incident cluster flag for each project."""
    return Warehouse.over(spark, exports_dir)["metrics.safety_by_project"]


def safety_by_unit(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Return recordable incident rates for each business unit."""
    return Warehouse.over(spark, exports_dir)["metrics.safety_by_unit"]


def safety_by_cause(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Return incidents aggregated by project, cause and type."""
    return Warehouse.over(spark, exports_dir)["metrics.safety_by_cause"]


def safety_detail(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Return all dated incidents by project, excluding the employee and narrative columns."""
    return Warehouse.over(spark, exports_dir)["metrics.safety_detail"]
