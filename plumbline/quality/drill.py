"""Fault injection for the quality gate: verify that the checks detect corrupted tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from plumbline.operators.frames import create_literal_df
from plumbline.plans import Warehouse
from plumbline.quality.checks import get_all_checks
from plumbline.quality.runner import (
    get_applicable_checks,
    get_failures,
    run_checks,
    get_checked_tables,
)
from plumbline.session import parallel_map


@dataclass(frozen=True)
class Fault:
    """A transformation that corrupts one table, and the checks expected to detect it."""

    name: str
    table: str
    damage: Callable[[DataFrame], DataFrame]
    check_ids: tuple[str, ...]


def run_fault_injection(wh: Warehouse, faults: Sequence[Fault]) -> DataFrame:
    """Inject each fault and return one row per fault and check, with its result and whether it blocks publication.

    Faults are applied at read time. No data is copied or written for them and downstream tables are not rebuilt,
    so faults are isolated from each other and leave the warehouse unchanged.
    """
    checks_by_id = {
        check.id: check
        for check in get_applicable_checks(wh, get_all_checks(wh.params))
    }
    baseline_tables = wh.fetch(
        get_checked_tables(
            checks_by_id[check_id] for fault in faults for check_id in fault.check_ids
        )
    )

    def evaluate_fault(fault: Fault) -> list[tuple]:
        corrupted_wh = wh.with_tables(
            {**baseline_tables, fault.table: fault.damage(wh[fault.table])}
        )
        results = run_checks(
            corrupted_wh, (checks_by_id[check_id] for check_id in fault.check_ids)
        )
        return [
            (fault.name, r.check_id, r.status, r.rows_affected, bool(get_failures([r])))
            for r in results
        ]

    rows = [
        row
        for fault_rows in parallel_map(wh.spark, evaluate_fault, faults)
        for row in fault_rows
    ]
    schema = "fault string, check_id string, status string, rows_affected bigint, blocks_publication boolean"
    return create_literal_df(wh.spark, rows, schema)
