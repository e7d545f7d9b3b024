"""Test that exports are read unchanged and outputs are committed atomically."""

from __future__ import annotations

import csv
import json
from collections import Counter
from datetime import date
from decimal import Decimal
from types import SimpleNamespace

import pytest

from plumbline import Warehouse
from plumbline.jobs.build import load_raw_exports
from plumbline.jobs.steps import StepFailed
from plumbline.operators.frames import create_literal_df
from plumbline.session import scale_shuffle_partitions, get_shared_folder
from plumbline.sources.exports import Delivery
from plumbline.sources.extracts import write_extract
from plumbline.sources.files import Folder
from plumbline.sources.layouts import CORE_EXPORTS, LAYOUTS
from plumbline.sources.scratch import Scratch
from plumbline.sources.versions import Version
from tests.support.compare import collect_by_key
from tests.support.settings import CLUSTER_LIKE_CONF, configured

# Synthetic values that CSV readers are known to parse incorrectly.
EDGE_CASE_VALUES = [
    " padded ",
    "a,b",
    'say "x"',
    '"',
    '""',
    "back\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "\r",
    "#note",
    "NULL",
    "é😀",
    " ",
    "",
]


def write_csv(
    path, header, rows, line_end="\n", quoting=csv.QUOTE_MINIMAL, encoding="utf-8"
):
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding=encoding) as file:
        csv.writer(file, lineterminator=line_end, quoting=quoting).writerows(
            [header, *rows]
        )


@pytest.mark.parametrize(
    "dialect",
    [
        {},
        {"line_end": "\r\n"},
        {"quoting": csv.QUOTE_ALL},
        {"line_end": "\r\n", "encoding": "utf-8-sig"},
    ],
    ids=["unix", "windows", "all quoted", "byte order mark"],
)
def test_csv_values_are_read_unchanged(spark, tmp_path, dialect):
    rows = [(value,) * 6 for value in EDGE_CASE_VALUES] * 2
    write_csv(
        tmp_path / "new files" / "timecards.csv", LAYOUTS["timecards"], rows, **dialect
    )
    loaded_rows = (
        Delivery(spark, str(tmp_path / "new files")).read("timecards").collect()
    )
    assert Counter(map(tuple, loaded_rows)) == Counter(
        tuple(value or None for value in row) for row in rows
    )


def test_reads_mixed_line_endings_across_and_within_files(spark, tmp_path):
    header = ",".join(LAYOUTS["timecards"])
    rows = [(value,) * 6 for value in EDGE_CASE_VALUES] * 200
    (tmp_path / "timecards.csv").mkdir()
    for name, line_endings in {
        "a": ["\r\n", "\n", "\n"],
        "b": ["\n", "\r\n"],
        "c": ["\n"],
        "d": ["\r\n"],
    }.items():
        with (tmp_path / "timecards.csv" / f"{name}.csv").open(
            "w", newline="", encoding="utf-8"
        ) as file:
            file.write(header + line_endings[0] * 2)
            for row_number, row in enumerate(rows, start=1):
                csv.writer(
                    file, lineterminator=line_endings[row_number % len(line_endings)]
                ).writerow(row)
            file.write('T1,5" pipe,,,,no line end')
    expected = [
        tuple(value or None for value in row)
        for row in [*rows, ("T1", '5" pipe', "", "", "", "no line end")]
    ]
    assert Counter(
        map(tuple, Delivery(spark, str(tmp_path)).read("timecards").collect())
    ) == Counter(expected * 4)


# Synthetic records that a permissive reader would truncate, pad, or merge with subsequent records.
@pytest.mark.parametrize(
    "record",
    [
        "T1,E1,J1,,1,234.5,0",
        "T1,E1,J1,,8,0,",
        "T1,E1,J1,,8,0,1,2",
        "T1,E1",
        'T1,"E1,J1,,8,0',
        'T1,E1,J1,,8,"0',
    ],
)
def test_malformed_record_fails_load_and_reports_source_file(spark, tmp_path, record):
    valid_lines = "T2,E1,J1,2026-01-03,8,0\n" * 100
    (tmp_path / "timecards.csv").mkdir()
    (tmp_path / "timecards.csv" / "week1.csv").write_text(
        f"{','.join(LAYOUTS['timecards'])}\n{valid_lines}{record}\n{valid_lines}"
    )
    with pytest.raises(
        Exception, match=r"export timecards: a record without 6 fields.*week1\.csv: T1"
    ):
        Delivery(spark, str(tmp_path)).read("timecards").count()


def test_raw_load_audits_input_and_replaces_previous_load(spark, tmp_path):
    exports_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    for export in CORE_EXPORTS:
        write_csv(exports_dir / f"{export}.csv" / "first.csv", LAYOUTS[export], [])
    for name in ("second", "third"):
        write_csv(
            exports_dir / "timecards.csv" / f"{name}.csv",
            LAYOUTS["timecards"],
            [("T1", "", " J", "é😀", "", "0")],
        )
        audit = collect_by_key(
            load_raw_exports(spark, str(exports_dir), output_dir), "table_name"
        )
    assert tuple(audit["timecards"]) == ("timecards", 2, 6, 4, 14)
    assert tuple(audit["projects"]) == ("projects", 0, 10, 0, 0)
    assert Warehouse.open(spark, output_dir)["raw.timecards"].count() == 2


def test_missing_exports_are_listed_in_error(spark, tmp_path):
    for export in set(CORE_EXPORTS) - {"billings", "timecards"}:
        write_csv(tmp_path / f"{export}.csv", LAYOUTS[export], [])
    with pytest.raises(StepFailed, match="billings, timecards"):
        load_raw_exports(spark, str(tmp_path))


def test_reordered_columns_are_rejected(spark, tmp_path):
    write_csv(tmp_path / "timecards.csv", sorted(LAYOUTS["timecards"]), [("x",) * 6])
    with pytest.raises(Exception, match="header does not conform"):
        Delivery(spark, str(tmp_path)).read("timecards").collect()


def test_only_committed_versions_are_visible(spark, tmp_path):
    root = str(tmp_path)
    assert Version.latest(spark, root) is None
    first = Version.begin(spark, root)
    first.write("numbers", spark.range(3))
    first.commit()

    uncommitted = Version.begin(spark, root)
    second = Version.resume(spark, root)
    uncommitted.write("numbers", spark.range(100))
    assert Version.latest(spark, root).read("numbers").count() == 3
    second.append("numbers", spark.range(2))
    second.commit()
    with pytest.raises(FileExistsError):
        uncommitted.commit()
    assert Version.latest(spark, root).read("numbers").count() == 5


def test_extracts_are_sorted_rounded_and_keep_nulls(spark, tmp_path):
    rows = [(n, date(2026, 1, 2), Decimal("1.00005"), 1 / 3) for n in range(50)] + [
        (None, None, None, float("nan"))
    ]
    df = create_literal_df(
        spark, rows, "n int, day date, exact decimal(9,5), rough double"
    ).repartition(5)
    with configured(spark, CLUSTER_LIKE_CONF):
        write_extract(df, str(tmp_path / "full"), ["-n"])
        write_extract(df.filter("n > 99"), str(tmp_path / "empty"))
    assert [part.read_text() for part in (tmp_path / "empty").glob("part-*")] == [""]
    part_files = sorted((tmp_path / "full").glob("part-*"))
    records = [
        json.loads(line)
        for part in part_files
        for line in part.read_text().splitlines()
    ]
    assert len(part_files) > 1
    assert [record["n"] for record in records] == [*range(49, -1, -1), None]
    assert records[0] == {
        "n": 49,
        "day": "2026-01-02",
        "exact": 1.0001,
        "rough": 0.333333,
    }
    assert records[-1] == dict.fromkeys(df.columns)


def test_scratch_folder_is_deleted_on_exit_and_leaves_conf_unchanged(spark):
    original_conf = spark.conf.getAll
    with Scratch(spark) as scratch:
        assert scratch.store(spark.range(10).repartition(2)).count() == 10
        assert Folder(spark, scratch.path).entries("")
    assert not Folder(spark, scratch.path).exists("")
    assert spark.conf.getAll == original_conf


def test_cluster_never_falls_back_to_local_folder():
    # Stub a cluster session with no checkpoint directory configured.
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_shuffle_partitions_scale_with_input_size_and_never_decrease(spark, samples):
    largest_bytes = Delivery(spark, str(samples / "sf0.1")).largest_export_bytes()
    assert largest_bytes == max(
        (samples / "sf0.1" / f"{export}.parquet").stat().st_size
        for export in CORE_EXPORTS
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "8"}):
        for stored_bytes, partitions in (
            (largest_bytes, "8"),
            (2**40, "8192"),
            (2**30, "8192"),
            (2**50, "100000"),
        ):
            scale_shuffle_partitions(spark, stored_bytes)
            assert spark.conf.get("spark.sql.shuffle.partitions") == partitions
