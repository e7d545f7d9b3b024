"""Audit replicas of WARC archives using Merkle trees.

Each record's stored bytes are hashed. A leaf hashes, in order, the records that start in one offset range, and each
parent hashes its children in order, up through archives and archive buckets to one root per replica. Offset ranges,
unlike record counts, stay aligned across replicas when corruption destroys record boundaries. The audit compares
the roots and descends only where hashes differ, so records are compared only in damaged leaves.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from plumbline.functions.labels import case_label, quoted
from plumbline.llm.warc import read_archives
from plumbline.operators.frames import (
    select_columns,
    with_columns,
    union_by_name,
    aggregate_by,
)
from plumbline.sources.scratch import Scratch, store

LEAF_BYTES = 2**16
NUM_BUCKETS = 1024


def audit_replicas(
    spark: SparkSession, replicas: Mapping[str, str], leaf_bytes: int = LEAF_BYTES
) -> DataFrame:
    """Compare the named replica folders and return one row per integrity failure.

    Each row has `replica`, `file`, `offset`, `length` and `finding`, plus the expected record's `record_id`, `url`
    and the replica to `restore_from`. Healthy or empty replicas produce no rows.

    The expected record is the intact version held by the most replicas at that offset. A replica's bytes are
    `corrupt` if they are not a readable record, `altered` if they are a different record, and `missing` if nothing
    starts there. If intact versions tie, each is `disputed`. Corruption shared by all replicas is also reported,
    with a null `restore_from`.
    """
    replica_dfs = (
        with_columns(read_archives(spark, folder, False), replica=quoted(name))
        for name, folder in replicas.items()
    )
    with Scratch(spark) as scratch:
        *levels, spans = build_merkle_trees(
            scratch.store(union_by_name(replica_dfs)), leaf_bytes, scratch
        )
        mismatches = _find_mismatches(levels[0], len(replicas))
        for level in levels[1:]:
            mismatches = _find_mismatches(
                _select_children(level, mismatches), len(replicas)
            )
        return store(
            _build_findings(_select_children(spans, mismatches), list(replicas))
        )


def build_merkle_trees(
    spans: DataFrame, leaf_bytes: int, scratch: Scratch
) -> list[DataFrame]:
    """Return one DataFrame per tree level, from roots to spans, with `replica`, `path`, `hash` and `intact`.

    A path consists of the bucket, the archive, each hex digit of the leaf index, and the span's offset. A node
    within an archive therefore has at most 16 children, and `leaf_bytes` bounds the number of spans in a leaf.
    """
    n_digits = len(
        f"{aggregate_by(spans, last='coalesce(max(offset), 0)').first()[0] // leaf_bytes:x}"
    )
    archive_path = f"array(string(pmod(xxhash64(file), {NUM_BUCKETS})), file)"
    leaf_path = f"regexp_extract_all(lpad(hex(offset DIV {leaf_bytes}), {n_digits}, '0'), '.', 0)"
    levels = [
        with_columns(
            spans,
            path=f"concat({archive_path}, {leaf_path}, array(lpad(hex(offset), 16, '0')))",
            hash="stored_sha256",
        )
    ]
    for depth in reversed(range(2 + n_digits + 1)):
        children = with_columns(
            levels[0], name=f"path[{depth}]", path=f"slice(path, 1, {depth})"
        )
        children_json = "to_json(sort_array(collect_list(struct(name, hash))))"
        parents = aggregate_by(
            children,
            ["replica", "path"],
            hash=f"unhex(sha2({children_json}, 256))",
            intact="every(intact)",
        )
        levels.insert(0, scratch.store(parents))
    return levels


def _find_mismatches(nodes: DataFrame, n_replicas: int) -> DataFrame:
    versions = aggregate_by(
        nodes, ["path", "hash"], sound=f"count(*) = {n_replicas} AND every(intact)"
    )
    return select_columns(versions.filter("NOT sound"), parent="path")


def _select_children(level: DataFrame, parents: DataFrame) -> DataFrame:
    return with_columns(level, parent="slice(path, 1, size(path) - 1)").join(
        parents, "parent", "left_semi"
    )


def _build_findings(spans: DataFrame, replicas: list[str]) -> DataFrame:
    version_struct = "struct(replica, hash, length, intact, record_id, url)"
    by_offset = aggregate_by(
        spans,
        ["file", "offset"],
        versions=f"sort_array(collect_list({version_struct}))",
    )
    votes = "transform(versions, one -> size(filter(versions, other -> other.intact AND other.hash = one.hash)))"
    by_offset = with_columns(
        with_columns(by_offset, votes=votes),
        leading="filter(versions, (one, i) -> votes[i] = array_max(votes))",
    )
    by_offset = with_columns(
        by_offset,
        trusted="if(size(leading) = array_max(votes), leading[0], NULL)",
        replica=f"explode(array({', '.join(map(quoted, replicas))}))",
    )
    replica_versions = with_columns(
        by_offset, held="get(filter(versions, one -> one.replica = replica), 0)"
    )
    finding = case_label(
        ("NOT held.intact", "corrupt"),
        ("held IS NULL AND trusted IS NOT NULL", "missing"),
        ("held IS NOT NULL AND trusted IS NULL", "disputed"),
        ("held.hash <> trusted.hash", "altered"),
    )
    return select_columns(
        replica_versions,
        "replica",
        "file",
        "offset",
        length="coalesce(held.length, trusted.length)",
        finding=finding,
        record_id="trusted.record_id",
        url="trusted.url",
        restore_from="trusted.replica",
    ).filter("finding IS NOT NULL")
