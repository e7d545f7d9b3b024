"""Staging layer: parse, standardize and deduplicate each export, and record rejected rows in the reject ledger.

`staging.<export>` holds the accepted rows and `rejects.<export>` holds the ledger entries for the rejected ones,
so together they always reconcile with `raw.<export>`.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions.parsing import parse_text, vendor_match_key
from plumbline.operators import quarantine
from plumbline.operators.canonical import (
    apply_spellings,
    apply_spellings_in_place,
    select_canonical_spellings,
)
from plumbline.operators.frames import select_columns, with_columns, union_by_name
from plumbline.operators.joins import lookup
from plumbline.operators.quarantine import (
    IS_ACCEPTED,
    LEDGER_COLUMNS,
    ForeignKeyRule,
    ValidationSpec,
)
from plumbline.plans.rules import VALIDATED_EXPORTS, get_validation_spec
from plumbline.plans.warehouse import DEFINITIONS, Definition, Warehouse, table
from plumbline.sources.layouts import LAYOUTS

# Patterns that match every table in this layer, for `Warehouse.storing`.
STAGING_TABLES = ("staging.*", "rejects.*")
# Worth materializing for any query that also reads receipts or invoices, since both are validated against it.
ORDER_LINES = "staging.purchase_orders"

# Exports whose vendor name frequencies determine the canonical spelling.
VENDOR_NAME_SOURCES = (
    "actual_costs",
    "purchase_orders",
    "ap_invoices",
    "commitments",
    "subcontract_pay_apps",
)

# Maps each export to (source vendor name column, staged canonical name column).
_VENDOR_COLUMNS = {
    **dict.fromkeys((*VENDOR_NAME_SOURCES, "equipment"), ("vendor_name", "vendor_std")),
    "inventory_items": ("preferred_vendor_name", "preferred_vendor_std"),
}
_KEEPS_RAW_VENDOR = ("actual_costs", "purchase_orders", "commitments")
_COLUMN_RENAMES = {"cost_impact_flag": "has_cost_impact", "as_of_date": "snapshot_date"}


@table("staging")
def vendor_map(wh: Warehouse) -> DataFrame:
    """Map each vendor name variant to its match key and canonical name. Counts all raw rows, including rejects."""
    source_dfs = wh.fetch(
        wh.names(*(f"raw.{export}" for export in VENDOR_NAME_SOURCES))
    ).values()
    names_df = union_by_name(
        select_columns(df, name=parse_text("vendor_name")) for df in source_dfs
    )
    return select_canonical_spellings(names_df, vendor_match_key).toDF(
        "raw_name", "vendor_key", "vendor_std", "raw_occurrences"
    )


@table("staging")
def cost_chart(wh: Warehouse) -> DataFrame:
    """Return the valid cost codes from the cost code master, falling back to budget lines if it is missing."""
    source_df = wh[
        "staging.cost_codes" if "staging.cost_codes" in wh else "staging.budget_lines"
    ]
    return source_df.select("cost_code").distinct().filter("cost_code IS NOT NULL")


def validate_export_rows(
    wh: Warehouse, export: str, raw_df: DataFrame
) -> tuple[DataFrame, ValidationSpec]:
    """Parse an export's raw rows (batch or streaming) and validate them against the staged parent tables."""
    spec = get_validation_spec(export, wh.params)
    return quarantine.validate_rows(raw_df, spec, _get_keys_by_parent(wh, spec)), spec


def join_staged_with_jobs(
    wh: Warehouse, export: str, projects_df: DataFrame
) -> DataFrame:
    """Join an export's staged rows on `project_id` to `projects_df`, which must have one row per staged project.

    If the staging table is still lazy, the foreign key check adds the project columns, which avoids a second join.
    """
    if not wh.is_lazy(f"staging.{export}"):
        return lookup(wh[f"staging.{export}"], projects_df, "project_id", salted=True)
    raw_df = wh[f"raw.{export}"]
    spec = get_validation_spec(export, wh.params)
    validated_df = quarantine.validate_rows(
        raw_df, spec, _get_keys_by_parent(wh, spec) | {"staging.projects": projects_df}
    )
    return select_staged_columns(
        wh,
        quarantine.get_accepted_rows(validated_df, spec, raw_df),
        spec,
        *projects_df.columns[1:],
    )


def select_staged_columns(
    wh: Warehouse, df: DataFrame, spec: ValidationSpec, *extra_columns: str
) -> DataFrame:
    """Select the staging table's columns from validated rows, with canonical vendor names, then `extra_columns`."""
    select_exprs = {
        column: [f"{column} AS {_COLUMN_RENAMES.get(column, column)}"]
        for column in spec.columns
    }
    if spec.table in _VENDOR_COLUMNS:
        vendor_column, canonical_column = _VENDOR_COLUMNS[spec.table]
        df = _with_canonical_vendor(wh, df, spec)
        select_exprs[vendor_column] = [
            canonical_column,
            *(
                [f"{vendor_column} AS vendor_raw"]
                if spec.table in _KEEPS_RAW_VENDOR
                else []
            ),
        ]
    return df.selectExpr(
        *(expr for exprs in select_exprs.values() for expr in exprs), *extra_columns
    )


@table("staging", partition_by=("source_table",))
def reject_ledger(wh: Warehouse) -> DataFrame:
    """Union the quarantined rows of all exports, each with one reason and its full raw row, for audit and replay."""
    return union_by_name(wh.layer("rejects").values())


def _with_canonical_vendor(
    wh: Warehouse, df: DataFrame, spec: ValidationSpec
) -> DataFrame:
    export, (vendor_column, canonical_column) = spec.table, _VENDOR_COLUMNS[spec.table]
    vendor_map_df = wh["staging.vendor_map"].select("raw_name", "vendor_std")
    # Spark can prune a plain lookup join from a lazy plan when the vendor column is unused, but not a salted join.
    salted = wh.stores(f"staging.{export}")
    is_map_stored = not wh.is_lazy("staging.vendor_map")
    if df.isStreaming or f"raw.{export}" not in wh:
        return apply_spellings(
            df, vendor_column, vendor_map_df, canonical_column, salted
        )
    if not salted:
        # To prune the join, Spark must also know the join key is unique, which it cannot infer from a stored map.
        unique_map_df = (
            vendor_map_df.dropDuplicates(["raw_name"])
            if is_map_stored
            else vendor_map_df
        )
        return apply_spellings(df, vendor_column, unique_map_df, canonical_column)
    key_source_df = quarantine.parse_columns(wh[f"raw.{export}"], spec)
    # Skip the in-place path when the export is written together with its rejects, to keep that a single pass.
    if is_map_stored and not _stores_staged_and_rejects(wh, export):
        return apply_spellings_in_place(
            df, vendor_column, vendor_map_df, canonical_column, key_source_df
        )
    return apply_spellings(
        df, vendor_column, vendor_map_df, canonical_column, salted, key_source_df
    )


def _get_keys_by_parent(wh: Warehouse, spec: ValidationSpec) -> dict[str, DataFrame]:
    return {
        fk_rule.parent: _get_parent_keys(wh, fk_rule)
        for fk_rule in spec.links
        if fk_rule.parent in wh
    }


def _get_parent_keys(wh: Warehouse, fk_rule: ForeignKeyRule) -> DataFrame:
    if fk_rule.parent == "staging.cost_chart":
        # Safe to broadcast at any data volume: five-digit codes limit the table to 100,000 rows.
        return F.broadcast(wh[fk_rule.parent])
    if fk_rule.parent == ORDER_LINES and wh.is_lazy(fk_rule.parent):
        return wh["keys.order_lines"]
    return wh[fk_rule.parent].select(fk_rule.column)


@table("keys")
def order_lines(wh: Warehouse) -> DataFrame:
    """Return the staged PO line IDs. Skips deduplication, which does not change the set of valid IDs."""
    validated_df, _ = validate_export_rows(
        wh, "purchase_orders", wh["raw.purchase_orders"]
    )
    return validated_df.filter(IS_ACCEPTED).select("po_line_id")


def _stores_staged_and_rejects(wh: Warehouse, export: str) -> bool:
    return (
        export in VALIDATED_EXPORTS
        and wh.stores(f"staging.{export}")
        and wh.stores(f"rejects.{export}")
    )


def _build_staged_table(export: str, wh: Warehouse) -> DataFrame:
    raw_df = wh[f"raw.{export}"]
    staging_table = f"staging.{export}"
    rejects_table = f"rejects.{export}"
    validated_df, spec = validate_export_rows(wh, export, raw_df)
    if not _stores_staged_and_rejects(wh, export):
        return select_staged_columns(
            wh, quarantine.get_accepted_rows(validated_df, spec, raw_df), spec
        )

    # Both accepted and rejected rows are written, so read, parse and join the export once for both tables.
    flagged_df = quarantine.with_ledger_columns(
        quarantine.reject_duplicates(validated_df, spec, raw_df), spec, wh.now
    )
    output_df = select_staged_columns(wh, flagged_df, spec, *LEDGER_COLUMNS)
    routed_df = with_columns(
        output_df,
        destination=f"if({IS_ACCEPTED}, '{staging_table}', '{rejects_table}')",
    )
    columns_by_table = {
        staging_table: output_df.columns[: -len(LEDGER_COLUMNS)],
        rejects_table: LEDGER_COLUMNS,
    }
    wh.version.write_split(staging_table, routed_df, "destination", columns_by_table)
    return wh.version.read(staging_table)


def _build_rejects_table(export: str, wh: Warehouse) -> DataFrame:
    if _stores_staged_and_rejects(wh, export):
        wh.fetch([f"staging.{export}"])
        return wh.version.read(f"rejects.{export}")
    raw_df = wh[f"raw.{export}"]
    validated_df, spec = validate_export_rows(wh, export, raw_df)
    return quarantine.build_ledger_rows(
        quarantine.reject_duplicates(validated_df, spec, raw_df), spec, wh.now
    )


for _export in LAYOUTS:
    DEFINITIONS[f"staging.{_export}"] = Definition(
        partial(_build_staged_table, _export), (f"raw.{_export}",)
    )
for _export in VALIDATED_EXPORTS:
    DEFINITIONS[f"rejects.{_export}"] = Definition(
        partial(_build_rejects_table, _export), (f"raw.{_export}",)
    )
