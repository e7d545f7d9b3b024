"""The operations layer: run parameters, load audits and row count reconciliation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions.aggregates import value_if, sum_or_zero
from plumbline.functions.labels import is_in, quoted
from plumbline.functions.numeric import EXACT_BELOW, to_wide_decimal
from plumbline.operators.frames import (
    select_columns,
    with_columns,
    create_literal_df,
    union_by_name,
    aggregate_by,
    zero_if_null,
)
from plumbline.operators.joins import left_join_all
from plumbline.operators.ranking import add_row_numbers
from plumbline.plans.marts import CONTROL_MEASURES
from plumbline.plans.warehouse import Warehouse, table
from plumbline.session import parallel_map


@table("ops")
def run_params(wh: Warehouse) -> DataFrame:
    """The build parameters as a single row, for warehouse consumers."""
    params = wh.params
    return create_literal_df(
        wh.spark,
        [
            (
                params.as_of,
                params.billing_threshold,
                params.cluster_incidents,
                params.cluster_days,
            )
        ],
        "as_of_date date, billing_threshold decimal(9,6), cluster_incidents int, cluster_days int",
    )


@table("ops")
def load_audit(wh: Warehouse) -> DataFrame:
    """Raw row count and load timestamp for each export."""
    counts = wh.row_counts(f"raw.{export}" for export in wh.exports)
    rows = [(export, counts[f"raw.{export}"], wh.started_at) for export in wh.exports]
    return create_literal_df(
        wh.spark, rows, "table_name string, row_count bigint, loaded_at timestamp"
    )


def build_load_profile(wh: Warehouse) -> DataFrame:
    """Count each export's rows, columns, null values and characters for reconciliation with the source system."""

    def profile_export(export: str) -> tuple:
        columns = wh[f"raw.{export}"].columns
        non_null_count_expr = " + ".join(f"count({column})" for column in columns)
        char_count_expr = " + ".join(
            f"coalesce(sum(length({column})), 0)" for column in columns
        )
        [stats] = aggregate_by(
            wh[f"raw.{export}"],
            rows="count(*)",
            filled=non_null_count_expr,
            chars=char_count_expr,
        ).collect()
        return (
            export,
            stats.rows,
            len(columns),
            stats.rows * len(columns) - stats.filled,
            stats.chars,
        )

    schema = "table_name string, row_count bigint, column_count int, null_values bigint, total_chars bigint"
    return create_literal_df(
        wh.spark, parallel_map(wh.spark, profile_export, wh.exports), schema
    )


@table("ops")
def staging_audit(wh: Warehouse) -> DataFrame:
    """Raw, staged and rejected rows per export, each counted from its own table. Staged plus rejected equals raw."""
    return build_staging_audit(wh, wh.exports, wh["staging.reject_ledger"])


def build_staging_audit(
    wh: Warehouse, exports: Sequence[str], ledger_df: DataFrame
) -> DataFrame:
    """Build the staging audit for `exports`, counting their rejected rows in `ledger_df`."""
    counts = wh.row_counts(
        f"{layer}.{export}" for layer in ("raw", "staging") for export in exports
    )
    rows = [
        (export, counts[f"raw.{export}"], counts[f"staging.{export}"])
        for export in exports
    ]
    counts_df = create_literal_df(
        wh.spark, rows, "table_name string, raw_rows bigint, staged_rows bigint"
    )
    reject_counts_df = (
        ledger_df.groupBy("source_table").count().toDF("table_name", "rejected_rows")
    )
    return zero_if_null(
        left_join_all(counts_df, [reject_counts_df], "table_name"), "rejected_rows"
    )


@table("ops")
def reject_summary(wh: Warehouse) -> DataFrame:
    """Quarantined row counts by export and reason, largest first, to help prioritize source data issues."""
    counts_df = aggregate_by(
        wh["staging.reject_ledger"],
        ["source_table", "reject_reason"],
        rejected_rows="count(*)",
    )
    ranked_df = add_row_numbers(
        counts_df,
        [F.desc("rejected_rows"), "source_table", "reject_reason"],
        "position",
    )
    return with_columns(ranked_df, position="int(position)")


@table("ops")
def mart_audit(wh: Warehouse) -> DataFrame:
    """Row count of each mart table and, for fact tables, the control total of the main measure."""

    def select_control_measure(name: str, df: DataFrame) -> DataFrame:
        measure = to_wide_decimal(CONTROL_MEASURES.get(name, "NULL"))
        return select_columns(
            df, table_name=quoted(name), is_row="true", measure=measure
        )

    marts = wh.layer("mart")
    table_names_df = create_literal_df(wh.spark, zip(marts), "table_name string")
    return aggregate_by(
        union_by_name(
            [
                *(select_control_measure(name, df) for name, df in marts.items()),
                table_names_df,
            ]
        ),
        "table_name",
        row_count="count(is_row)",
        control_total=value_if(
            sum_or_zero("measure"), is_in("table_name", CONTROL_MEASURES)
        ),
    )


@table("ops")
def outsized_jobs(wh: Warehouse) -> DataFrame:
    """Jobs with an amount so large (almost certainly a data error) that their metrics may have only 15-digit precision."""
    amount_columns = (
        "revised_contract_value",
        "original_budget_cost",
        "revised_budget_cost",
        "actual_cost_to_date",
        "estimated_cost_at_completion",
        "billed_to_date",
    )
    max_abs_amount = (
        f"greatest({', '.join(f'abs({column})' for column in amount_columns)})"
    )
    return (
        wh["metrics.project_position"]
        .filter(f"{max_abs_amount} >= {EXACT_BELOW}")
        .select("project_id", *amount_columns)
    )
