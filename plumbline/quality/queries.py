"""Entry points that run a single check group directly against an exports directory.

Only the tables a group depends on are built. Tables it scans more than once are materialised in a working
directory first.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from plumbline.params import RunParams
from plumbline.plans import Warehouse
from plumbline.plans.staging import STAGING_TABLES
from plumbline.quality import checks
from plumbline.quality.runner import Check, results_to_dataframe, run_checks


def _run_check_group(
    wh: Warehouse, group: Callable[[RunParams], list[Check]], *extra_columns: str
) -> DataFrame:
    results = results_to_dataframe(wh.spark, run_checks(wh, group(wh.params)))
    return results.select(
        "check_id", "severity", "status", "rows_affected", *extra_columns
    )


def checks_raw_profile(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Check that no export is empty, and count the source issues that staging will fix or quarantine."""
    return _run_check_group(Warehouse.over(spark, exports_dir), checks.raw_profile)


def checks_staging_keys(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Check key uniqueness and referential integrity in the staging tables."""
    return _run_check_group(
        Warehouse.over(spark, exports_dir).storing("staging.*"),
        checks.staging_keys,
        "rows_checked",
    )


def checks_staging_required(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Check that required columns in the staging tables are not null."""
    wh = Warehouse.over(spark, exports_dir).storing(*STAGING_TABLES)
    return _run_check_group(wh, checks.staging_required, "rows_checked")


def checks_staging_ranges(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Check ranges, allowed values and date order in the staging tables."""
    return _run_check_group(Warehouse.over(spark, exports_dir), checks.staging_ranges)


def checks_reconciliation(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Reconcile row counts and totals across the raw exports, staging, the reject ledger and the mart."""
    wh = Warehouse.over(spark, exports_dir).storing(*STAGING_TABLES, "mart.dim_*")
    return _run_check_group(wh, checks.reconciliation, "source_total", "target_total")


def checks_mart_integrity(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Check the mart for key uniqueness, referential integrity, date gaps, cost freshness and confidential columns."""
    return _run_check_group(
        Warehouse.over(spark, exports_dir).storing("staging.vendor_map", "mart.*"),
        checks.mart_integrity,
    )


def checks_metrics(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Check that metrics are in range, have no join fan-out, and reconcile with their source tables."""
    wh = Warehouse.over(spark, exports_dir).storing(
        "staging.*", "mart.dim_*", "metrics.*"
    )
    return _run_check_group(wh, checks.metric_consistency)


def checks_business_exceptions(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Count the orders, invoices, receivables and other items that need manual follow-up."""
    return _run_check_group(
        Warehouse.over(spark, exports_dir), checks.business_exceptions
    )
