"""Weekly refresh: build every layer, run the quality checks, and publish only if no critical check fails."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumbline.functions.aggregates import sum_or_zero
from plumbline.jobs.build import LAYERS, build_layers
from plumbline.jobs.gate import check_warehouse
from plumbline.jobs.steps import EXIT_GATE_CLOSED, EXIT_OK, step
from plumbline.operators.frames import (
    create_literal_df,
    combine_single_rows,
    aggregate_by,
)
from plumbline.params import (
    DEFAULT_PARAMS,
    DEFAULT_THRESHOLDS,
    AlertThresholds,
    RunParams,
)
from plumbline.quality.runner import get_failures
from plumbline.reports.publication import publish
from plumbline.session import resolve_output_folder


def full_refresh(
    spark: SparkSession,
    exports_dir: str,
    out_dir: str | None = None,
    params: RunParams = DEFAULT_PARAMS,
    limits: AlertThresholds = DEFAULT_THRESHOLDS,
    roles: bool = False,
) -> DataFrame:
    """Refresh `out_dir` from a delivery and return a single-row run summary.

    Failing the quality gate does not raise: the new warehouse is kept for inspection, the previous publication
    stays live, and `exit_code` is 1. Any other failure raises `StepFailed`.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    wh = build_layers(spark, exports_dir, out_dir, params, *LAYERS)
    _, results = check_warehouse(wh, out_dir)
    num_failed = len(get_failures(results))
    num_flagged_jobs = None
    if not num_failed:
        with step("publication"):
            num_flagged_jobs = (
                publish(wh, out_dir, limits, roles).read("weekly.flagged_jobs").count()
            )

    status_df = create_literal_df(
        spark,
        [
            (
                len(results),
                num_failed,
                not num_failed,
                EXIT_GATE_CLOSED if num_failed else EXIT_OK,
                num_flagged_jobs,
            )
        ],
        "checks_run bigint, checks_failed bigint, published boolean, exit_code int, flagged_jobs bigint",
    )
    row_totals = {
        column: f"sum({column})"
        for column in ("raw_rows", "staged_rows", "rejected_rows")
    }
    return combine_single_rows(
        wh["ops.run_params"].select("as_of_date"),
        aggregate_by(wh["ops.staging_audit"], **row_totals),
        aggregate_by(wh["metrics.project_summary"], summary_rows="count(*)"),
        aggregate_by(wh["staging.actual_costs"], total_cost=sum_or_zero("amount")),
        aggregate_by(wh["staging.billings"], total_billed=sum_or_zero("gross_billed")),
        status_df,
    )
