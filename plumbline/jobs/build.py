"""Build the warehouse up to a chosen layer. A build replaces the previous one only when it is complete."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumbline.functions.parsing import parse_text
from plumbline.jobs.steps import blamed_on, log, step
from plumbline.params import DEFAULT_PARAMS, RunParams
from plumbline.plans import Warehouse
from plumbline.plans.audits import build_load_profile
from plumbline.session import parallel_map

# Layers in build order, each mapped to the operations tables that audit it.
LAYERS = {
    "raw": ("ops.run_params", "ops.load_audit"),
    "staging": ("ops.staging_audit", "ops.reject_summary"),
    "mart": ("ops.mart_audit",),
    "metrics": ("ops.outsized_jobs",),
}

# Metrics do not depend on the mart, so those two layers are built in parallel.
_BUILD_PHASES = (("raw",), ("staging",), ("mart", "metrics", "operations"))

_JOB_STATUS = f"""
    WITH future AS (
        SELECT {parse_text("get_json_object(raw_row_json, '$.project_id')")} AS project_id, count(*) AS postings
        FROM staging_reject_ledger
        WHERE source_table = 'actual_costs' AND reject_reason = 'future_period'
        GROUP BY 1
    )
    SELECT project_id, (SELECT max(as_of_date) FROM run_params) AS as_of_date, actual_cost_to_date,
           coalesce(postings, 0) AS future_postings, pct_complete, ar_open, oldest_pending_age_days
    FROM project_summary LEFT JOIN future USING (project_id)
"""


def build_layers(
    spark: SparkSession,
    exports_dir: str,
    out_dir: str | None,
    params: RunParams,
    *layers: str,
) -> Warehouse:
    """Write the given layers in order, with their audits, and commit them. Raises `StepFailed` naming the layer."""
    audit_tables = [name for layer in layers for name in LAYERS[layer]]
    with step("delivery"):
        wh = Warehouse.over(spark, exports_dir, params)
        wh.delivery.require()
        wh = wh.storing(
            *(f"{layer}.*" for layer in layers),
            "rejects.*",
            *audit_tables,
            out_dir=out_dir,
        )
    tables_by_layer = {layer: wh.names(f"{layer}.*") for layer in layers} | {
        "operations": audit_tables
    }

    def build_layer(layer: str) -> None:
        with blamed_on(f"{layer} layer"):
            wh.fetch(tables_by_layer[layer])

    with step("build"):
        for phase in _BUILD_PHASES:
            parallel_map(
                spark,
                build_layer,
                [layer for layer in phase if layer in tables_by_layer],
            )
        wh.commit()
    if "metrics" in layers and (outsized_count := wh.row_count("ops.outsized_jobs")):
        log.warning(
            "%d jobs have amounts too large for exact figures; see the table outsized_jobs",
            outsized_count,
        )
    return wh


def load_raw_exports(
    spark: SparkSession, exports_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load CSV or Parquet exports into the raw layer unchanged, as strings, and return each one's load profile."""
    return build_load_profile(
        build_layers(spark, exports_dir, out_dir, DEFAULT_PARAMS, "raw")
    )


def build_staging(
    spark: SparkSession,
    exports_dir: str,
    out_dir: str | None = None,
    params: RunParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Write the staging layer, vendor map and reject ledger; return raw, staged and rejected row counts per export."""
    return build_layers(spark, exports_dir, out_dir, params, "staging")[
        "ops.staging_audit"
    ]


def build_marts(
    spark: SparkSession,
    exports_dir: str,
    out_dir: str | None = None,
    params: RunParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Write the staging layer and the star schema; return each mart table's row count and control total."""
    return build_layers(spark, exports_dir, out_dir, params, "staging", "mart")[
        "ops.mart_audit"
    ]


def build_warehouse(
    spark: SparkSession,
    exports_dir: str,
    out_dir: str | None = None,
    params: RunParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Rebuild every layer as of `params.as_of` and register the tables as SQL views.

    Returns the metrics most sensitive to the as-of date for each budgeted job, queried from those views.
    """
    build_layers(spark, exports_dir, out_dir, params, *LAYERS).register_views()
    return spark.sql(_JOB_STATUS)


def restate_previous_quarter(
    spark: SparkSession,
    exports_dir: str,
    out_dir: str | None = None,
    params: RunParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Run `build_warehouse` as of the quarter end before `params.as_of`, for comparison with current figures."""
    return build_warehouse(spark, exports_dir, out_dir, params.at_quarter_end(-1))
