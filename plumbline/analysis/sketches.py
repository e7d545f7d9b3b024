"""Non-additive metrics, estimated with mergeable sketches of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions.aggregates import total
from plumbline.functions.labels import case_label
from plumbline.operators.frames import with_columns, aggregate_by
from plumbline.plans import Warehouse, terms
from plumbline.plans.staging import join_staged_with_jobs

# 2**14 hashes per sketch: exact up to 16,384 workers, with a standard error of 0.8% above that.
SKETCH_LOG_SIZE = 14
# Quantiles have a relative rank error of at most 1/10,000.
QUANTILE_ACCURACY = 10_000


def workforce(wh: Warehouse, log_size: int = SKETCH_LOG_SIZE) -> DataFrame:
    """Compute exact hours and approximate distinct workers per business unit and month, per unit, and company-wide.

    Timecards are sketched once, and the rollup merges the monthly sketches. A theta sketch union retains the
    smallest hashes, so the estimate is unaffected by row order or duplicate timecards.
    """
    project_units = wh["staging.projects"].select("project_id", "business_unit")
    timecards = join_staged_with_jobs(wh, "timecards", project_units).filter(
        "week_ending IS NOT NULL"
    )
    monthly_df = aggregate_by(
        with_columns(timecards, month="trunc(week_ending, 'month')"),
        ["business_unit", "month"],
        hours=f"sum({terms.HOURS_WORKED})",
        sketch=f"theta_sketch_agg(employee_id, {log_size})",
    )
    level = case_label(
        ("grouping(business_unit) = 1", "company"),
        ("grouping(month) = 1", "unit"),
        otherwise="unit_month",
    )
    rollup_df = monthly_df.rollup("business_unit", "month").agg(
        F.expr(level).alias("level"),
        F.expr(total("hours", scale=1)).alias("hours"),
        F.theta_sketch_estimate(F.theta_union_agg("sketch", log_size)).alias("workers"),
    )
    return rollup_df.selectExpr(
        "level",
        "business_unit",
        "left(string(month), 7) AS year_month",
        "hours",
        "workers",
    )


def delivery_lateness(wh: Warehouse) -> DataFrame:
    """Compute each vendor's median, 90th-percentile and maximum days late, since a mean hides the tail."""
    vendor_stats = aggregate_by(
        wh["metrics.po_line_status"].filter("days_late_delivered IS NOT NULL"),
        "vendor_name",
        delivered_lines="count(*)",
        quantiles=f"approx_percentile(days_late_delivered, array(0.5, 0.9), {QUANTILE_ACCURACY})",
        max_days_late="max(days_late_delivered)",
    )
    return vendor_stats.selectExpr(
        "vendor_name",
        "delivered_lines",
        "quantiles[0] AS p50_days_late",
        "quantiles[1] AS p90_days_late",
        "max_days_late",
    )
