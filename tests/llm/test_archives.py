"""Tests for WARC round trips and replica audits, using synthetic pages with injected corruption."""

from __future__ import annotations

import gzip
import hashlib
import random
from collections import Counter
from datetime import UTC, datetime

import pytest

from plumbline.llm.fixity import audit_replicas, build_merkle_trees
from plumbline.llm.warc import read_archives, write_archives
from plumbline.operators.frames import with_columns, create_literal_df, union_by_name
from plumbline.sources.scratch import Scratch
from tests.llm.corpus import random_text, row_counts

CAPTURED_AT = datetime(2026, 1, 2, 3, 4, 5, tzinfo=UTC)
FILES = [f"pages-00000{index}.warc.gz" for index in range(3)]
LEAF_BYTES = 512


def make_pages(spark, rows):
    pages_df = create_literal_df(spark, rows, "page_id bigint, url string, html string")
    return pages_df.selectExpr("*", "0 AS id", "0 AS archive", "0 AS record")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(12)
    bodies = [
        None,
        "",
        "é😀\r\n\r\nWARC/1.1\r\n\r\n",
        random_text(rng, 30_000),
        *(random_text(rng, 40) for _ in range(150)),
    ]
    pages = [
        (page_id, f"https://example.org/{page_id}", body)
        for page_id, body in enumerate(bodies)
    ]
    return [
        *pages,
        pages[5],
        (5, "https://example.org/same-id", "x"),
        (None, None, "y"),
        (200, "a\r\nb", "z"),
    ]


@pytest.fixture(scope="module")
def original(spark, rows, tmp_path_factory):
    """Write the source archives and return their directory and the sorted spans of each file."""
    archive_dir = tmp_path_factory.mktemp("archives") / "first copy"
    written_df = write_archives(
        make_pages(spark, rows), str(archive_dir), len(FILES), CAPTURED_AT
    )
    spans = sorted(read_archives(spark, str(archive_dir)).collect())
    assert row_counts(written_df) == Counter(
        Counter(span.file for span in spans).items()
    )
    return archive_dir, {
        file: [span for span in spans if span.file == file] for file in FILES
    }


def make_replica(original, replica_dir, mutations=None):
    """Copy the archives, applying any per-file mutation. A mutation that returns None omits the file."""
    replica_dir.mkdir()
    for file in FILES:
        content = (mutations or {}).get(file, bytes)((original[0] / file).read_bytes())
        if content is not None:
            (replica_dir / file).write_bytes(content)
    return str(replica_dir)


def flip_bits_at(*offsets):
    return lambda content: bytes(
        byte ^ (offset in offsets) for offset, byte in enumerate(content)
    )


def test_pages_round_trip_exactly(spark, rows, original, tmp_path):
    archive_dir, spans = original
    sanitized_urls = {None: "about:blank", "a\r\nb": "a%0D%0Ab"}
    actual = Counter(
        (span.url, span.content.decode()) for file in FILES for span in spans[file]
    )
    assert actual == Counter(
        (sanitized_urls.get(url, url), html or "") for _, url, html in set(rows)
    )

    span = spans[FILES[0]][3]
    record = gzip.decompress(
        (archive_dir / FILES[0]).read_bytes()[span.offset : span.offset + span.length]
    )
    assert record.startswith(b"WARC/1.1\r\n") and record.endswith(
        b"\r\n\r\n" + span.content + b"\r\n\r\n"
    )
    assert (
        b"WARC-Date: 2026-01-02T03:04:05Z" in record
        and hashlib.sha256(span.content).hexdigest().encode() in record
    )

    write_archives(
        make_pages(spark, rows[::-1]).repartition(4),
        str(tmp_path),
        len(FILES),
        CAPTURED_AT,
    )
    assert all(
        (tmp_path / file).read_bytes() == (archive_dir / file).read_bytes()
        for file in FILES
    )
    with pytest.raises(FileExistsError):
        write_archives(make_pages(spark, rows), str(tmp_path), 1, CAPTURED_AT)


def test_audit_locates_corrupt_altered_and_missing_records(spark, original, tmp_path):
    first, second, third = original[1].values()
    # Byte 4 of a gzip member is part of the timestamp, which the checksum does not cover.
    mutations = {
        FILES[0]: flip_bits_at(
            first[2].offset + 60,
            first[9].offset,
            first[10].offset + 30,
            first[20].offset + 4,
        ),
        FILES[1]: lambda content: content[: second[-2].offset + 20],
        FILES[2]: lambda content: None,
    }
    replicas = {
        name: make_replica(original, tmp_path / name, mutations if name == "b" else {})
        for name in "abc"
    }
    expected_faults = {
        "corrupt": [first[2], first[9], second[-2]],
        "altered": [first[20]],
        "missing": [first[10], second[-1], *third],
    }
    findings_df = audit_replicas(spark, replicas, LEAF_BYTES)
    assert row_counts(
        findings_df, "replica", "file", "offset", "finding", "url", "restore_from"
    ) == Counter(
        ("b", span.file, span.offset, finding, span.url, "a")
        for finding, spans in expected_faults.items()
        for span in spans
    )


def test_two_replicas_cannot_resolve_shared_corruption_or_ties(
    spark, original, tmp_path
):
    corrupt_offset, disputed_offset = (
        span.offset for span in original[1][FILES[0]][4:30:20]
    )
    replicas = {
        "a": make_replica(
            original, tmp_path / "a", {FILES[0]: flip_bits_at(corrupt_offset + 50)}
        ),
        "b": make_replica(
            original,
            tmp_path / "b",
            {FILES[0]: flip_bits_at(corrupt_offset + 50, disputed_offset + 4)},
        ),
    }
    actual = row_counts(
        audit_replicas(spark, replicas), "replica", "offset", "finding", "restore_from"
    )
    expected_faults = [(corrupt_offset, "corrupt"), (disputed_offset, "disputed")]
    assert actual == Counter(
        (name, *fault, None) for name in "ab" for fault in expected_faults
    )


def test_bit_flip_changes_one_merkle_node_per_level(spark, original, tmp_path):
    replica_dirs = [
        str(original[0]),
        make_replica(original, tmp_path / "b", {FILES[1]: flip_bits_at(2000)}),
    ]
    spans_df = union_by_name(
        with_columns(read_archives(spark, replica_dir), replica=str(i))
        for i, replica_dir in enumerate(replica_dirs)
    )
    with Scratch(spark) as scratch:
        levels = [
            row_counts(level, "path", "hash")
            for level in build_merkle_trees(spans_df, LEAF_BYTES, scratch)
        ]
    assert len(levels) >= 6
    assert [
        len({path for (path, _), replica_count in level.items() if replica_count < 2})
        for level in levels
    ] == [1] * len(levels)


def test_intact_and_empty_replicas_have_no_findings(spark, original, tmp_path):
    assert audit_replicas(
        spark, {"a": str(original[0]), "b": make_replica(original, tmp_path / "b")}
    ).isEmpty()
    assert write_archives(
        make_pages(spark, []), str(tmp_path / "empty"), 2, CAPTURED_AT
    ).isEmpty()
    assert audit_replicas(spark, dict.fromkeys("ab", str(tmp_path / "empty"))).isEmpty()
