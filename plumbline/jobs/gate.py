"""Run data quality checks on a warehouse and record the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumbline.functions.labels import quoted
from plumbline.jobs.steps import log, step
from plumbline.params import DEFAULT_PARAMS, RunParams
from plumbline.plans import Warehouse
from plumbline.plans.staging import STAGING_TABLES
from plumbline.quality.checks import get_all_checks
from plumbline.quality.history import CheckHistory, summarise_run
from plumbline.quality.runner import CheckResult, get_failures, run_checks
from plumbline.session import resolve_output_folder
from plumbline.sources.exports import MissingExportError
from plumbline.sources.layouts import CORE_EXPORTS


def check_warehouse(wh: Warehouse, out_dir: str) -> tuple[str, list[CheckResult]]:
    """Run all checks, append the run to the history in `out_dir`, and log failures. Returns the run ID and results."""
    with step("quality checks"):
        # Checks on missing tables are skipped, which is only acceptable for optional exports.
        if missing := [export for export in CORE_EXPORTS if export not in wh.exports]:
            raise MissingExportError(
                f"the warehouse has no raw table for {', '.join(missing)}"
            )
        results = run_checks(wh, get_all_checks(wh.params))
        run_id = CheckHistory(wh.spark, out_dir).append(results)
    for result in get_failures(results):
        log.error(
            "%s failed (%d): %s [%s]",
            result.check_id,
            result.rows_affected,
            result.description,
            result.detail,
        )
    return run_id, results


def run_quality_checks(
    spark: SparkSession,
    exports_dir: str,
    out_dir: str | None = None,
    params: RunParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Check whether a delivery would pass the quality gate, building the required tables in a scratch directory.

    The run is appended to the check history in `out_dir`. Returns check and violation counts by family and status.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    wh = Warehouse.over(spark, exports_dir, params).storing(
        *STAGING_TABLES, "mart.*", "metrics.*"
    )
    run_id, _ = check_warehouse(wh, out_dir)
    return summarise_run(
        CheckHistory(spark, out_dir).all_runs().filter(f"run_id = {quoted(run_id)}")
    )
