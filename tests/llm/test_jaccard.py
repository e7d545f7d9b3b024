"""Tests for near-duplicate groups and link counts against a brute-force all-pairs comparison."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import duckdb
import pytest

from plumbline.llm import jaccard, postings
from plumbline.llm.jaccard import group_near_duplicates, drop_near_duplicates
from plumbline.llm.postings import find_shared_keys
from plumbline.llm.queries import NEAR_DUPLICATE_GROUPS_SQL, near_duplicate_groups
from plumbline.llm.tiles import assign_tiles
from plumbline.operators import joins
from plumbline.sources.scratch import Scratch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_unchanged,
    make_documents,
    random_text,
    mutate_words,
    shingles,
    row_counts,
)
from tests.support.compare import collect_by_key
from tests.support.settings import CLUSTER_LIKE_CONF, configured


def brute_force_groups(rows, width, percent):
    shingle_sets = [shingles(text, width) for _, text in rows]
    link_counts = Counter()
    groups = [{n} for n in range(len(rows))]
    for left, right in itertools.combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            link_counts.update((left, right))
            if groups[left] is not groups[right]:
                groups[left] |= groups[right]
                for member in groups[left]:
                    groups[member] = groups[left]
    for index, (doc_id, _) in enumerate(rows):
        component_id = min(
            (
                rows[member][0]
                for member in groups[index]
                if rows[member][0] is not None
            ),
            default=None,
        )
        yield doc_id, len(shingle_sets[index]), component_id, link_counts[index]


def make_near_duplicate_corpus(rng):
    """Yield near-duplicates around the threshold (star and chain graphs), texts with shared passages, and very short texts."""
    for num_words, num_variants in ((30, 25), (60, 25), (150, 120), (400, 10)):
        base_text = random_text(rng, num_words)
        yield from (
            mutate_words(rng, base_text, rng.randint(0, num_words // 25))
            for _ in range(num_variants)
        )
        yield from itertools.accumulate(
            range(12),
            lambda text, _: mutate_words(rng, text, 2),
            initial=base_text.upper(),
        )
    passages = [random_text(rng, rng.randint(5, 80)) for _ in range(6)]
    for _ in range(80):
        yield " ".join(
            [
                *rng.sample(passages, rng.randint(1, 3)),
                random_text(rng, rng.randint(0, 12)),
            ]
        )
    yield from (" ".join(rng.choices("ab", k=rng.randint(1, 9))) for _ in range(60))
    yield from (random_text(rng, 50) for _ in range(20))


@pytest.mark.parametrize(
    ("width", "percent", "capacity"),
    [(5, 80, jaccard.TILE_CAPACITY), (5, 80, 9000), (2, 55, 20_000)],
)
def test_groups_and_link_counts_match_brute_force(
    spark, monkeypatch, width, percent, capacity
):
    monkeypatch.setattr(jaccard, "TILE_CAPACITY", capacity)
    monkeypatch.setattr(joins, "HOT_KEYS", 20)
    rng = random.Random(capacity)
    texts = [
        *make_near_duplicate_corpus(rng),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ÉCOLE a",
        "école a",
        "a\u00a0b",
        "A\x0bB ",
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, start=-5))
    rows += [
        *rows[:5],
        (None, texts[7]),
        (None, "alone and without an id"),
        (3, random_text(rng, 9)),
    ]
    with configured(spark, CLUSTER_LIKE_CONF):
        actual = row_counts(
            group_near_duplicates(make_documents(spark, rows), width, percent)
        )
    assert actual == Counter(brute_force_groups(rows, width, percent))


def test_keeps_one_row_per_group(spark):
    rng = random.Random(8)
    long_text = random_text(rng, 60_000)
    at_threshold = random_text(rng, 14).split()
    below_threshold = random_text(rng, 13).split()
    rows = [
        (9, long_text),
        (3, mutate_words(rng, long_text, 200)),
        (4, " ".join(at_threshold)),
        (5, " ".join(at_threshold[:12])),
        (6, " ".join(below_threshold)),
        (7, " ".join(below_threshold[:11])),
        *[(10, "a copy")] * 50,
        (11, "A  COPY"),
        (12, None),
        (13, None),
        (14, ""),
        (15, ""),
    ]
    docs_df = make_documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert sorted(collect_by_key(deduped_df, "doc_id")) == [
        3,
        4,
        6,
        7,
        10,
        12,
        13,
        14,
        15,
    ]
    assert_columns_unchanged(deduped_df, docs_df)


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, " "), (3, " ")]], ids=["empty", "no words"]
)
def test_empty_or_blank_input_has_no_links(spark, rows):
    assert row_counts(group_near_duplicates(make_documents(spark, rows))) == Counter(
        (doc_id, 0, doc_id, 0) for doc_id, _ in rows
    )


@pytest.mark.parametrize(
    "fan_out", [postings.MAX_FAN_OUT, 3, 2], ids=["one hop", "two hops", "three hops"]
)
def test_finds_both_hot_and_rare_shared_keys(spark, monkeypatch, fan_out):
    monkeypatch.setattr(postings, "MAX_FAN_OUT", fan_out)
    keys_df = spark.range(3000, numPartitions=5).selectExpr(
        "id AS owner", "array(-1L, xxhash64(id), xxhash64('twin', id % 2990)) AS keys"
    )
    actual = collect_by_key(
        find_shared_keys(keys_df, lambda block: block["keys"], 9000), "owner", "keys"
    )
    expected = {
        row.owner: [-1] + row.keys[2:] * (row.owner % 2990 < 10)
        for row in keys_df.collect()
    }
    assert {owner: sorted(keys) for owner, keys in actual.items()} == {
        n: sorted(keys) for n, keys in expected.items()
    }


def test_hot_group_is_split_across_tiles(spark):
    members_df = spark.range(3000).selectExpr(
        "id AS owner", "if(id < 1000, -1, id DIV 2) AS group"
    )
    with Scratch(spark) as scratch:
        tile_sizes = row_counts(
            assign_tiles(members_df, "1", 100, scratch),
            "group",
            "low_part",
            "high_part",
        )
    assert max(tile_sizes.values()) < 300
    assert sum(size for (group, *_), size in tile_sizes.items() if group >= 0) == 2000


def test_large_near_identical_group_is_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    tile_row_counts = []
    original_map_tiles = jaccard.map_tiles

    def spy_map_tiles(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return original_map_tiles(tiles_df, *args)

    monkeypatch.setattr(jaccard, "TILE_CAPACITY", 20_000)
    monkeypatch.setattr(jaccard, "map_tiles", spy_map_tiles)
    page = random_text(random.Random(14), 100)
    groups_df = group_near_duplicates(
        make_documents(
            spark, [(doc_id, f"{page} visitor {doc_id}") for doc_id in range(3000)]
        )
    )
    assert row_counts(groups_df, "component_id", "n_links") == {(0, 2999): 3000}
    assert tile_row_counts == [0]


def test_query_matches_reference_sql(spark, samples):
    with duckdb.connect() as conn:
        conn.read_parquet(str(samples / "sf0.01/documents.parquet")).create_view(
            "documents"
        )
        expected = Counter(conn.sql(NEAR_DUPLICATE_GROUPS_SQL).fetchall())
    assert row_counts(near_duplicate_groups(spark, str(samples / "sf0.01"))) == expected
