"""Export metrics tables as sorted JSON for the dashboard, at row level so totals can be recomputed for any scope."""

from __future__ import annotations

from pyspark.sql import DataFrame

from plumbline.operators.frames import create_literal_df
from plumbline.plans import Warehouse
from plumbline.session import parallel_map, run_concurrently
from plumbline.sources.extracts import write_extract
from plumbline.sources.versions import Version
from plumbline.vocabulary import CONFIDENTIAL_COLUMNS

# Tables exported in full, with their leading sort columns. A '-' prefix sorts descending.
SORT_ORDERS = {
    "metrics.project_summary": "project_id",
    "metrics.portfolio_kpis": "",
    "metrics.operations_kpis": "",
    "metrics.project_cost_curve": "project_id month_end",
    "metrics.project_billing_curve": "project_id month_end",
    "metrics.project_cost_by_code": "project_id cost_code",
    "metrics.change_order_detail": "project_id submitted_date change_order_id",
    "metrics.safety_by_project": "project_id",
    "metrics.safety_detail": "incident_date incident_id",
    "metrics.backlog": "-backlog_amount",
    "metrics.opportunities_by_stage": "business_unit stage_order",
    "metrics.win_rate_by_unit": "business_unit",
    "metrics.po_line_status": "po_line_id",
    "metrics.long_lead_watch": "promised_date",
    "metrics.three_way_match_exceptions": "-exception_amount",
    "metrics.ap_open_items": "-days_past_due reference_id",
    "metrics.ar_open_items": "-days_past_due billing_id",
    "metrics.subcontract_position": "project_id vendor_name",
    "metrics.commitment_vs_budget": "project_id cost_code",
    "metrics.equipment_usage_detail": "project_id equipment_id",
    "metrics.inventory_status": "days_of_cover",
    "metrics.rfi_open_detail": "-days_past_due",
    "metrics.milestone_detail": "project_id planned_date",
    "metrics.people": "",
    "metrics.bu_leads": "",
    "ops.staging_audit": "-rejected_rows table_name",
    "ops.reject_summary": "position",
}
# Extracts are named after their tables, except the staging audit, which is named after the pipeline job it audits.
_EXTRACT_NAMES = {"ops.staging_audit": "build_staging"}
# JSON repeats every field name in every row, so an extract with more values than this is compressed.
MAX_PLAIN_VALUES = 500_000


def write_dashboard(
    wh: Warehouse, publication: Version, check_results_df: DataFrame
) -> DataFrame:
    """Write the extracts, check results and run metadata. Return each extract's row and column counts."""
    output_dir = publication.new_output("dashboard")
    extract_names = {
        table: _EXTRACT_NAMES.get(table, table.partition(".")[2])
        for table in wh.names(*SORT_ORDERS)
    }
    row_counts = wh.row_counts(extract_names)

    def export_table(table: str) -> int:
        df = wh[table].drop(*CONFIDENTIAL_COLUMNS)
        is_large = row_counts[table] * len(df.columns) > MAX_PLAIN_VALUES
        write_extract(
            df,
            f"{output_dir}/{extract_names[table]}",
            SORT_ORDERS[table].split(),
            compressed=is_large,
        )
        return len(df.columns)

    metadata_df = create_literal_df(
        wh.spark,
        [(wh.params.as_of, wh.started_at)],
        "as_of_date date, generated_at timestamp",
    )
    column_counts, *_ = run_concurrently(
        wh.spark,
        lambda: parallel_map(wh.spark, export_table, extract_names),
        lambda: write_extract(metadata_df, f"{output_dir}/meta"),
        lambda: write_extract(
            check_results_df, f"{output_dir}/check_results", ["check_id"]
        ),
    )
    extract_stats = zip(
        extract_names.values(), row_counts.values(), column_counts, strict=True
    )
    return create_literal_df(
        wh.spark,
        extract_stats,
        "extract_name string, row_count bigint, column_count int",
    )
