"""Test top-k vector search against brute-force pairwise scoring."""

from __future__ import annotations

import math
import random
from collections import Counter

import duckdb
import pytest

from plumbline.llm import top_k as search
from plumbline.llm.queries import NEAREST_VECTORS_SQL, nearest_vectors
from plumbline.llm.top_k import quantise, top_k
from plumbline.operators.frames import create_literal_df
from tests.llm.corpus import row_counts
from tests.support.compare import collect_by_key


def brute_force_top_k(vectors, query_ids, k):
    for query_id in query_ids:
        candidate_ids = (vec_id for vec_id in vectors if vec_id != query_id)
        scored = sorted(
            (-sum(x * y for x, y in zip(vectors[query_id], vectors[vec_id])), vec_id)
            for vec_id in candidate_ids
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        )


def run_top_k(spark, vectors, query_ids, k, **options):
    vectors_df = create_literal_df(
        spark, vectors.items(), "vec_id bigint, vector array<bigint>"
    )
    return row_counts(
        top_k(
            vectors_df.filter(vectors_df.vec_id.isin(query_ids)),
            vectors_df,
            k,
            **options,
        )
    )


@pytest.mark.parametrize(
    ("spread", "slices", "head"), [(2, 2, 5), (300, 3, 5), (2**29, 2, 64)], ids=str
)
def test_top_k_matches_brute_force(spark, monkeypatch, spread, slices, head):
    monkeypatch.setattr(search, "QUERIES_PER_BLOCK", 30)
    monkeypatch.setattr(search, "CANDIDATES_PER_BLOCK", 150)
    rng = random.Random(spread)
    sample_vectors = [
        [rng.randint(-spread, spread) for _ in range(rng.choice([7, 7, 7, 4]))]
        for _ in range(400)
    ]
    sample_vectors += [sample_vectors[0]] * 150 + [[0] * 7, []] * 10
    rng.shuffle(sample_vectors)
    vectors = dict(enumerate(sample_vectors, start=-100))
    query_ids = {
        *list(vectors)[::9],
        sample_vectors.index([]) - 100,
        sample_vectors.index([0] * 7) - 100,
    }
    actual = run_top_k(spark, vectors, query_ids, 5, slices=slices, head=head)
    assert actual == Counter(brute_force_top_k(vectors, query_ids, 5))


@pytest.mark.parametrize("count", [0, 1, 4])
def test_handles_fewer_than_k_candidates(spark, count):
    vectors = {vec_id: [vec_id - 2, -3] for vec_id in range(count)}
    assert run_top_k(spark, vectors, list(vectors), 10) == Counter(
        brute_force_top_k(vectors, vectors, 10)
    )


def test_quantise_drops_invalid_vectors_and_deduplicates_ids(spark):
    invalid_vectors = [
        None,
        [None, 1.0],
        [math.nan],
        [math.inf],
        [0.0, -math.inf],
        [3e38],
    ]
    rows = [
        (1, [0.5, -0.0001]),
        (2, []),
        (3, [2.0]),
        (3, [1.0]),
        (3, [1.0]),
        (None, [1.0]),
        *enumerate(invalid_vectors, start=4),
    ]
    embeddings_df = create_literal_df(
        spark, rows, "vec_id bigint, embedding array<float>"
    )
    quantised_df = quantise(
        embeddings_df.selectExpr("*", "0 AS vector", "0 AS scaled", "0 AS x")
    )
    assert collect_by_key(quantised_df, "vec_id", "vector") == {
        1: [512, -1],
        2: [],
        3: [1024],
    }


def test_nearest_vectors_matches_reference_sql(spark, samples):
    with duckdb.connect() as connection:
        connection.read_parquet(str(samples / "sf0.1/embeddings.parquet")).create_view(
            "embeddings"
        )
        expected = Counter(connection.sql(NEAREST_VECTORS_SQL).fetchall())
    assert row_counts(nearest_vectors(spark, str(samples / "sf0.1"))) == expected
