"""Helpers for writing small test deliveries and injecting dirty data. All corrupted values are synthetic."""

from __future__ import annotations

import random
from collections.abc import Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from plumbline.functions import parsing
from plumbline.sources.layouts import CORE_EXPORTS, LAYOUTS

Rows = list[dict[str, str | None]]

_BLANKS = [None, None, "", "  "]
_EDGE_CASE_TEXTS = [
    "Ünïcödé 建設",
    "tab\tinside",
    "line\r\nbreak",
    'say "x" \\ y',
    "Unlisted",
    "ON HOLD",
    "credit",
    "😀",
]
_EDGE_CASE_NUMBERS = [
    "3.5",
    "-0.5",
    "1e1",
    ".5",
    "5.",
    "+2",
    "80.04",
    "80.05",
    "1e40",
    "NaN",
    "1 2",
    "４２",
    "7\t",
    "0",
]
_EDGE_CASES_BY_PARSER = {
    parsing.parse_date: [
        "2026-09-30",
        "2026-10-01",
        "9/30/2025",
        "2025-10-1",
        "2026-08-31",
        "2026-10-30",
        "2026-10-31",
        "2026-02-30",
        "2026-09-30 00:00",
        "26-9-3",
        "2024-02-29",
        "2029-01-31",
        "2026-09-30\n",
        "2026-7-2",
        "2026-12-31",
    ],
    parsing.parse_money: [
        "0",
        "-0.004",
        "$1,000.005",
        "-$250",
        "0.01",
        "1e3",
        "(5)",
        "12345678901234567",
        "$",
    ],
    parsing.parse_cost_code: ["0-3.3 00", "99999", "1234", "123456", "٠٣٣٠٠"],
    parsing.parse_text: _EDGE_CASE_TEXTS,
}
_EDGE_CASE_VENDORS = [
    "建設",
    "株式会社",
    "A & B Co.",
    "a and b",
    "A&B Company",
    "Co",
    "X Co Inc",
    "x co",
]
_ROUND_AMOUNTS = [
    "0",
    "0.01",
    "0.05",
    "1",
    "2",
    "5",
    "50",
    "100",
    "100",
    "100",
    "105",
    "200",
    "1000",
    "-100",
]


def write_rows(path: Path, export: str, rows: Rows) -> None:
    """Write rows to a single Parquet file with an all-string schema. Omitted columns are written as null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    unknown_columns = {column for row in rows for column in row} - set(LAYOUTS[export])
    assert not unknown_columns, f"{export} has no column {unknown_columns}"
    pq.write_table(
        pa.Table.from_pylist(
            rows, pa.schema((name, pa.string()) for name in LAYOUTS[export])
        ),
        path,
    )


def write_delivery(exports_dir: Path, exports: Mapping[str, Rows]) -> str:
    """Write the exports as Parquet files and return their directory. Omitted core exports are written with no rows."""
    for export, rows in (dict.fromkeys(CORE_EXPORTS, []) | dict(exports)).items():
        write_rows(exports_dir / f"{export}.parquet", export, rows)
    return str(exports_dir)


def read_delivery(exports_dir: str | Path) -> dict[str, Rows]:
    return {
        export: pq.read_table(f"{exports_dir}/{export}.parquet").to_pylist()
        for export in CORE_EXPORTS
    }


def inject_dirty_data(
    exports: Mapping[str, Rows], seed: int, round_amounts: bool = False
) -> dict[str, Rows]:
    """Return shuffled exports with blanks, edge cases, values from other rows, duplicates and a skewed project key.

    With `round_amounts`, monetary values come from a short list so that ties, zeros and exact thresholds are common.
    """
    rng = random.Random(seed)
    skewed_project_id = exports["projects"][0]["project_id"]
    dirty_exports = {}
    for export, rows in exports.items():
        id_column, *value_columns = LAYOUTS[export]
        is_master = export in ("projects", "employees")
        duplicates = (
            []
            if is_master
            else [*rng.choices(rows, k=len(rows) // 10), *[rows[0]] * 20]
        )
        dirty_exports[export] = [dict(row) for row in (*rows, *duplicates)]
        for row in dirty_exports[export]:
            for column in value_columns:
                if round_amounts and LAYOUTS[export][column] is parsing.parse_money:
                    row[column] = rng.choice(_ROUND_AMOUNTS)
                if rng.random() < 0.04:
                    row[column] = _make_dirty_value(
                        rng, export, column, rng.choice(rows)[column]
                    )
            if not is_master and "project_id" in row and rng.random() < 0.2:
                row["project_id"] = skewed_project_id
            if rng.random() < 0.02:
                row[id_column] = (
                    f" {row[id_column]} "
                    if is_master
                    else rng.choice([" ", rows[1][id_column]])
                )
        rng.shuffle(dirty_exports[export])
    return dirty_exports


def _make_dirty_value(
    rng: random.Random, export: str, column: str, sampled_value: str | None
) -> str | None:
    parser_edge_cases = _EDGE_CASES_BY_PARSER.get(
        LAYOUTS[export][column], _EDGE_CASE_NUMBERS + _EDGE_CASE_TEXTS
    )
    edge_cases = _EDGE_CASE_VENDORS if column == "vendor_name" else parser_edge_cases
    return rng.choice(
        [
            rng.choice(_BLANKS),
            rng.choice(edge_cases),
            sampled_value,
            sampled_value and f" {sampled_value} ",
        ]
    )
