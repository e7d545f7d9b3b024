"""Standalone entry points that build each report directly from an exports folder.

These bypass the quality gate; use the weekly refresh to publish validated data. Reports that write output use
`out_dir`, or a new working folder if it is not set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumbline.params import DEFAULT_THRESHOLDS
from plumbline.plans import Warehouse
from plumbline.plans.rules import VALIDATED_EXPORTS
from plumbline.plans.staging import ORDER_LINES, STAGING_TABLES
from plumbline.quality.checks import get_all_checks
from plumbline.quality.history import CheckHistory
from plumbline.quality.runner import results_to_dataframe, run_checks
from plumbline.reports import access, alerts
from plumbline.reports.dashboard import write_dashboard
from plumbline.reports.publication import publishing, write_dictionary
from plumbline.reports.weekly import write_alerts, write_document
from plumbline.session import resolve_output_folder


def job_vendor_lateness(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Return vendors that are late on a specific active job but not across all jobs."""
    return alerts.find_late_vendors(
        Warehouse.over(spark, exports_dir), DEFAULT_THRESHOLDS
    )


def weekly_job_flags(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Return one row per active job and triggered alert rule, with a message showing the relevant metrics."""
    return alerts.job_flags(
        Warehouse.over(spark, exports_dir).storing(ORDER_LINES), DEFAULT_THRESHOLDS
    )


def weekly_watch_items(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Return chronically late vendors and three-way-match totals, with abbreviated currency labels."""
    wh = Warehouse.over(spark, exports_dir).storing(ORDER_LINES)
    return alerts.watch_items(wh, DEFAULT_THRESHOLDS).drop("detail")


def weekly_flagged_jobs(
    spark: SparkSession, exports_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the weekly flags and thresholds, and return the flagged jobs, most urgent first."""
    with publishing(spark, out_dir) as publication:
        return write_alerts(
            Warehouse.over(spark, exports_dir).storing(ORDER_LINES),
            publication,
            DEFAULT_THRESHOLDS,
        )


def weekly_report_document(
    spark: SparkSession, exports_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the quality checks, write the weekly Markdown report with their counts, and return its numbered lines."""
    wh = Warehouse.over(spark, exports_dir).storing(
        *STAGING_TABLES, "mart.*", "metrics.*"
    )
    check_results = results_to_dataframe(
        spark, run_checks(wh, get_all_checks(wh.params))
    )
    with publishing(spark, out_dir) as publication:
        write_alerts(wh, publication, DEFAULT_THRESHOLDS)
        return write_document(wh, publication, DEFAULT_THRESHOLDS, check_results)


def export_dashboard_data(
    spark: SparkSession, exports_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the dashboard's JSON extracts, and return a summary of each extract's rows and columns."""
    out_dir = resolve_output_folder(spark, out_dir)
    wh = Warehouse.over(spark, exports_dir).storing(
        *STAGING_TABLES, "metrics.*", "ops.*"
    )
    with publishing(spark, out_dir) as publication:
        return write_dashboard(
            wh, publication, CheckHistory(spark, out_dir).latest_run()
        )


def data_dictionary(
    spark: SparkSession, exports_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the data dictionary, and return its entries for the raw exports and their validated staging tables.

    If `out_dir` contains a warehouse, the written dictionary also covers its mart, metrics and operations tables.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    built_tables = (
        Warehouse.open(spark, out_dir).written()
        if Warehouse.exists(spark, out_dir)
        else {}
    )
    downstream_tables = {
        name: df
        for name, df in built_tables.items()
        if name.startswith(("mart.", "metrics.", "ops."))
    }
    wh = Warehouse.over(spark, exports_dir).with_tables(downstream_tables)
    with publishing(spark, out_dir) as publication:
        validated_tables = (f"staging.{export}" for export in VALIDATED_EXPORTS)
        entries = write_dictionary(
            wh, publication, "raw.*", *validated_tables, *downstream_tables
        )
        return entries.filter("layer IN ('raw', 'staging')").drop("nullable")


def role_scoped_projects(
    spark: SparkSession, exports_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write jobs and detail rows per role, and return the jobs in each scope with restricted values masked as null."""
    wh = Warehouse.over(spark, exports_dir).storing(
        "staging.vendor_map", *access.DETAIL_TABLES
    )
    with publishing(spark, out_dir) as publication:
        return access.write_role_folders(wh, publication)


def role_scoped_kpis(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Return the headline KPIs recomputed for each role's scope."""
    return access.compute_scoped_kpis(Warehouse.over(spark, exports_dir))


def role_scoped_aging(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Return open payables and receivables by aging bucket for each role's scope."""
    return access.scoped_aging(Warehouse.over(spark, exports_dir))


def role_scoped_vendors(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Return the vendor scorecard recomputed for each role's scope."""
    return access.scoped_vendors(
        Warehouse.over(spark, exports_dir).storing(ORDER_LINES)
    )
