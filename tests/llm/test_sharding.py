"""Tests that the permutation is bijective and invertible, and produces balanced shards with contiguous slots."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from plumbline.llm.queries import shard_layout
from plumbline.llm.sharding import assign_shards, permute, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_unchanged,
    make_documents,
    row_counts,
)
from tests.support.settings import CLUSTER_LIKE_CONF, configured


@pytest.mark.parametrize("count", [1, 2, 17, 1024, 1025])
def test_permutation_is_bijective_and_invertible(spark, count):
    ids_df = spark.range(count).selectExpr("id", "id AS image")
    permuted_df = permute(ids_df, "image", count, seed=5)
    assert sorted(row.image for row in permuted_df.collect()) == list(range(count))
    assert (
        permute(permuted_df, "image", count, seed=5, inverse=True)
        .filter("image <> id")
        .isEmpty()
    )


def test_permutation_is_uncorrelated_across_adjacent_ids_and_seeds(spark):
    ids_df = spark.range(5000).selectExpr("id", "id AS one", "id AS other")
    ids, seed1_ids, seed2_ids = np.array(
        permute(permute(ids_df, "one", 5000, 1), "other", 5000, 2).collect()
    ).T
    for pair in (
        (ids, seed1_ids),
        (seed1_ids, seed2_ids),
        (seed1_ids[1:], seed1_ids[:-1]),
    ):
        assert abs(np.corrcoef(*pair)[0, 1]) < 0.05


def test_shards_are_balanced_contiguous_and_deterministic(spark, tmp_path):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "long " * 100_000, *map(str, range(200))]),
        *[(7, "a copy")] * 100,
        (None, "no id"),
    ]
    docs_df = make_documents(spark, rows)
    with configured(spark, CLUSTER_LIKE_CONF):
        sharded_df = assign_shards(docs_df.selectExpr("*", "'stale' AS shard"), 8)
        write_shards(sharded_df, str(tmp_path / "shards"))
    assert row_counts(sharded_df, "shard", "slot") == Counter(
        (position % 8, position // 8) for position in range(len(rows))
    )
    assert row_counts(sharded_df, "doc_id", "text") == Counter(rows)
    assert row_counts(sharded_df) == row_counts(
        assign_shards(make_documents(spark, rows[::-1], partitions=1), 8)
    )
    assert_columns_unchanged(sharded_df.drop("shard", "slot"), docs_df)

    files = sorted((tmp_path / "shards" / "shard=3").glob("part-*"))
    slots = [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ]
    assert slots == list(range(len(rows) // 8 + 1))


def test_layout_reports_size_and_checksum_per_document(spark, tmp_path):
    make_documents(spark, enumerate(EDGE_CASE_TEXTS)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    encoded_texts = [(text or "").encode() for text in EDGE_CASE_TEXTS]
    actual = row_counts(
        shard_layout(spark, str(tmp_path)),
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "grown_shard",
    )
    assert actual == Counter(
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in enumerate(encoded_texts)
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_documents(spark, []), 8).isEmpty()
