"""Entry points that run each streaming job until all available export files are processed.

When rerun with the same `out_dir`, a job reads only the files that arrived since the previous run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumbline.plans import Warehouse
from plumbline.session import resolve_output_folder
from plumbline.streaming import feeds
from plumbline.streaming.feed import Feed


def _run_feed_to_completion(
    feed: type[Feed], spark: SparkSession, exports_dir: str, out_dir: str | None
) -> DataFrame:
    return feed(
        Warehouse.over(spark, exports_dir),
        exports_dir,
        resolve_output_folder(spark, out_dir),
    ).catch_up()


def stream_cost_intake(
    spark: SparkSession, exports_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage or quarantine each cost posting exactly once and return counts and dollar totals by outcome and period."""
    return _run_feed_to_completion(feeds.CostIntake, spark, exports_dir, out_dir)


def stream_weekly_hours(
    spark: SparkSession, exports_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update hours and headcount per project and week as timecards arrive, with no cutoff for late data."""
    return _run_feed_to_completion(feeds.WeeklyHours, spark, exports_dir, out_dir)


def stream_billing_upsert(
    spark: SparkSession, exports_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert incoming pay applications into one row per invoice, deduplicating across files."""
    return _run_feed_to_completion(feeds.BillingUpsert, spark, exports_dir, out_dir)


def stream_receipt_invoice_match(
    spark: SparkSession, exports_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match incoming receipts and vendor invoices to order lines, regardless of arrival order."""
    return _run_feed_to_completion(
        feeds.ReceiptInvoiceMatch, spark, exports_dir, out_dir
    )


def stream_safety_clusters(
    spark: SparkSession, exports_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Alert as soon as a project has five incidents within 90 days, including late-arriving reports."""
    return _run_feed_to_completion(feeds.SafetyClusters, spark, exports_dir, out_dir)
