"""Revalidate quarantined rows against a later as-of date."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from plumbline.operators import quarantine
from plumbline.operators.frames import select_columns, with_columns, aggregate_by
from plumbline.operators.joins import lookup
from plumbline.operators.quarantine import IS_ACCEPTED, LEDGER_COLUMNS
from plumbline.params import DEFAULT_PARAMS, RunParams
from plumbline.plans import Warehouse
from plumbline.plans.rules import DATED_EXPORTS, get_validation_spec
from plumbline.plans.staging import validate_export_rows, select_staged_columns
from plumbline.session import resolve_output_folder, checkpoint_dataframe

_LEDGER = "staging.reject_ledger"

# Tables that a cost replay needs from an earlier build; the source export may no longer exist.
_COST_REPLAY_INPUTS = (
    "staging.actual_costs",
    "rejects.actual_costs",
    "staging.projects",
    "staging.cost_chart",
    "staging.vendor_map",
)


def replay(spark: SparkSession, out_dir: str, as_of: date) -> dict[str, DataFrame]:
    """Advance a warehouse to a later as-of date, so that its staging layer and reject ledger match a fresh build.

    Every export with a date rule is revalidated. Quarantined costs and incidents are parsed from the ledger's JSON,
    and those that now pass are appended to their staging table. Invoices are restaged from the raw layer, because
    one that now passes may supersede a staged duplicate. Raises `ValueError` if a required table is missing. All
    changes are committed atomically, so an interrupted or repeated replay creates no duplicates. Downstream layers
    are invalidated and recomputed on demand.

    Returns the revalidated rows, with their `old_reason`, for each export that was replayed from the ledger.
    """
    previous_wh = Warehouse.open(spark, out_dir)
    if as_of < previous_wh.params.as_of:
        raise ValueError(
            f"cannot replay as of {as_of}: rows are already staged up to {previous_wh.params.as_of}"
        )
    existing = previous_wh.version.tables
    to_replay = []
    to_restage = []
    for export in DATED_EXPORTS:
        output_tables = [
            name
            for name in (f"staging.{export}", f"rejects.{export}")
            if name in existing
        ]
        spec = get_validation_spec(export, previous_wh.params)
        required_tables = [link.parent for link in spec.links] if output_tables else []
        if len(output_tables) == 2 and not spec.duplicates:
            to_replay.append(export)
        elif output_tables:
            to_restage.append(export)
            required_tables.append(f"raw.{export}")
        if missing := [name for name in required_tables if name not in previous_wh]:
            raise ValueError(
                f"cannot judge {export} again without {', '.join(missing)}; build the warehouse anew"
            )

    stale = (
        _LEDGER,
        *(
            f"{layer}.{export}"
            for export in to_restage
            for layer in ("staging", "rejects")
        ),
    )
    version = previous_wh.version.successor()
    prefixes = ("raw.", "staging.", "rejects.", "ops.load_audit")
    version.tables = {
        name: table
        for name, table in existing.items()
        if name.startswith(prefixes) and name not in stale
    }
    wh = replace(previous_wh.as_of(as_of), version=version, stored=stale)
    validated_dfs = {
        export: _replay_from_ledger(previous_wh, wh, export) for export in to_replay
    }
    for export in to_restage:
        _restage_export(previous_wh, wh, export)
    if _LEDGER in existing:
        wh.fetch([_LEDGER])
    wh.commit()
    return validated_dfs


def replay_costs(spark: SparkSession, out_dir: str, as_of: date) -> DataFrame:
    """Run `replay` and return one row per replayed cost posting, with its old and new reject reason."""
    return select_columns(
        replay(spark, out_dir, as_of)["actual_costs"],
        "cost_id",
        "project_id",
        "period",
        "amount",
        "old_reason",
        new_reason="reject_reason",
        recovered=IS_ACCEPTED,
    )


def replay_rejected_costs(
    spark: SparkSession,
    exports_dir: str,
    out_dir: str | None = None,
    params: RunParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Stage a delivery's costs, then replay their rejects as of the end of the following quarter."""
    out_dir = resolve_output_folder(spark, out_dir)
    wh = Warehouse.over(spark, exports_dir, params).amending(
        *_COST_REPLAY_INPUTS, out_dir=out_dir
    )
    wh.fetch(_COST_REPLAY_INPUTS)
    wh.commit()
    return replay_costs(spark, out_dir, params.at_quarter_end(1).as_of)


def _replay_from_ledger(
    previous_wh: Warehouse, wh: Warehouse, export: str
) -> DataFrame:
    history_cols = ("reject_reason AS old_reason", "rejected_at AS first_rejected_at")
    raw_df = quarantine.raw_rows(
        previous_wh[f"rejects.{export}"],
        get_validation_spec(export, wh.params),
        *history_cols,
    )
    validated_df, spec = validate_export_rows(wh, export, raw_df)
    validated_df = checkpoint_dataframe(validated_df)
    rejected_at = f"if(reject_reason = old_reason, first_rejected_at, {wh.now})"
    wh.version.append(
        f"staging.{export}",
        select_staged_columns(wh, validated_df.filter(IS_ACCEPTED), spec),
    )
    wh.version.write(
        f"rejects.{export}",
        quarantine.build_ledger_rows(validated_df, spec, rejected_at),
    )
    return validated_df


def _restage_export(previous_wh: Warehouse, wh: Warehouse, export: str) -> None:
    """Restage an export from the raw layer. Rows rejected again for the same reason keep their first `rejected_at`."""
    rejects_table = f"rejects.{export}"
    join_keys = ["raw_row_json", "reject_reason"]
    wh.fetch([f"staging.{export}"])
    df = lookup(
        wh.version.read(rejects_table),
        aggregate_by(
            previous_wh[rejects_table], join_keys, first_time="min(rejected_at)"
        ),
        join_keys,
    )
    wh.version.write(
        rejects_table,
        with_columns(df, rejected_at="coalesce(first_time, rejected_at)").select(
            *LEDGER_COLUMNS
        ),
    )
