"""Exact top-k inner product search using the three-phase uniform threshold algorithm (TPUT; Cao and Wang, 2004).

Vectors are split by dimension into slices. A score is the sum of one partial score per slice, and each task processes
only one slice of a query block and a candidate block.

1. Compute exact scores for the top candidates in each slice. The k-th best total is a lower bound (`floor`).
2. Any candidate that reaches the bound must score at least `floor / slices` in some slice. Every block of every slice
   returns the entries at or above that cutoff. Candidates whose upper bound is below the lower bound are pruned.
3. Compute exact scores for the remaining candidates.

The query set grows with the table, so it is never collected to the driver. Cutoffs are joined to the queries instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plumbline.functions import Sql
from plumbline.llm.batches import ship_library
from plumbline.operators.dedupe import keep_first
from plumbline.operators.frames import (
    select_columns,
    with_columns,
    union_by_name,
    aggregate_by,
)
from plumbline.operators.joins import lookup
from plumbline.sources.scratch import Scratch, store

QUERIES_PER_BLOCK = 2048
CANDIDATES_PER_BLOCK = 8192
_QUERIES_PER_PRODUCT = 256

_BLOCK_KEYS = ("slice", "query_block", "candidate_block")
_PAIR_KEYS = ("query_id", "vec_id")
_ENTRY_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)
_NO_SCORE = np.iinfo(np.int64).min

# Maps (query table, ascending candidate ids, partial scores) to a boolean mask of the entries to emit.
EntrySelector = Callable[[pa.Table, np.ndarray, np.ndarray], np.ndarray]


def quantise(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return `vec_id` and an integer `vector` with floor(scale * x) for each component x of `embedding`.

    Rows are dropped if the id, the vector or a component is null, if a component is not finite, or if the norm is so
    large that a score might overflow 63 bits. Rows are deduplicated by id, keeping the vector that sorts first.
    """
    scaled = select_columns(
        embeddings,
        vec_id="bigint(vec_id)",
        scaled=f"transform(embedding, x -> {scale} * double(x))",
    )
    valid = scaled.filter(
        f"vec_id IS NOT NULL AND aggregate(scaled, 0D, (sum, x) -> sum + x * x) < {2**61}D"
    )
    return keep_first(
        select_columns(valid, "vec_id", vector="transform(scaled, x -> floor(x))"),
        "vec_id",
        ["vector"],
    )


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int, slices: int = 2, head: int = 64
) -> DataFrame:
    """Return up to `k` top-scoring candidates per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs must be in the format returned by `quantise`. Self-matches are excluded, ties go to the smaller id,
    and shorter vectors are zero-padded. `head` is the number of candidates fetched per query and slice in phase 1;
    like `slices`, it affects performance but not the result. If either input is empty, the result is empty.
    """
    head = max(head, k)
    with Scratch(queries.sparkSession) as scratch:
        # Among duplicate vectors only the smallest ids can rank. Keep k + 1, since one may be the query itself.
        eligible = _top_n_per_group(
            candidates.select("vec_id", "vector"), "vector", "vec_id", k + 1
        ).drop("rank")
        partial_scores = _PartialScores(
            scratch.store(queries.select("vec_id", "vector")),
            scratch.store(eligible),
            slices,
        )

        top_per_slice = _top_scores(
            partial_scores.entries(partial(_top_n_mask, length=head)),
            head,
            "query_id, slice",
        )
        initial_top = scratch.store(
            _top_scores(partial_scores.exact_scores(top_per_slice), k).drop("rank")
        )

        above_cutoff = partial_scores.entries(
            partial(_cutoff_mask, slices=slices),
            _kth_scores(initial_top, k),
            ["query_id"],
        )
        partial_sums = scratch.store(
            aggregate_by(
                above_cutoff,
                _PAIR_KEYS,
                score="sum(score)",
                unseen=f"{slices} - count(*)",
            )
        )
        fully_scored = partial_sums.filter("unseen = 0").drop("unseen")
        refined_top = scratch.store(
            _top_scores(union_by_name([initial_top, fully_scored]).distinct(), k).drop(
                "rank"
            )
        )
        lower_bounds = _kth_scores(refined_top, k).join(
            select_columns(
                _kth_scores(initial_top, k), "query_id", first_floor="floor"
            ),
            "query_id",
        )
        upper_bound = f"score + unseen * (first_floor DIV {slices})"
        unresolved = lookup(
            partial_sums.filter("unseen > 0"), lower_bounds, "query_id"
        ).filter(f"{upper_bound} >= floor")

        final_top = _top_scores(
            union_by_name(
                [refined_top, partial_scores.exact_scores(unresolved)]
            ).distinct(),
            k,
        )
        return store(final_top.select("query_id", "rank", "vec_id", "score"))


class _PartialScores:
    """Per-slice scores for every query-candidate pair, computed on demand and never persisted."""

    def __init__(self, queries: DataFrame, candidates: DataFrame, slices: int):
        ship_library(queries.sparkSession)
        n_query_blocks = queries.count() // QUERIES_PER_BLOCK + 1
        n_candidate_blocks = candidates.count() // CANDIDATES_PER_BLOCK + 1
        self._candidate_block = _block_id("vec_id", n_candidate_blocks)
        slice_exprs = ", ".join(
            f"filter(vector, (x, place) -> place % {slices} = {index})"
            for index in range(slices)
        )
        explode_expr = f"posexplode(array({slice_exprs})) AS (slice, part)"
        self._queries = with_columns(
            queries.selectExpr("vec_id AS query_id", explode_expr),
            query_block=_block_id("query_id", n_query_blocks),
            candidate_block=f"explode(sequence(0, {n_candidate_blocks - 1}))",
        )
        self._candidates = with_columns(
            candidates.selectExpr("vec_id", explode_expr),
            query_block=f"explode(sequence(0, {n_query_blocks - 1}))",
            candidate_block=self._candidate_block,
        )

    def entries(
        self,
        selector: EntrySelector,
        requests: DataFrame | None = None,
        join_keys: list[str] | None = None,
    ) -> DataFrame:
        """Return the (`query_id`, `vec_id`, `score`, `slice`) entries chosen by `selector`.

        If given, `requests` is joined to the queries on `join_keys`, so the selector can read its columns.
        """

        def score_block(
            key: tuple, queries: pa.Table, candidates: pa.Table
        ) -> pa.Table:
            selected = pa.Table.from_batches(
                _select_entries(queries, candidates.sort_by("vec_id"), selector),
                _ENTRY_SCHEMA,
            )
            return selected.append_column("slice", pa.repeat(key[0], len(selected)))

        queries = (
            self._queries
            if requests is None
            else self._queries.join(requests, join_keys)
        )
        blocks = queries.groupBy(*_BLOCK_KEYS).cogroup(
            self._candidates.groupBy(*_BLOCK_KEYS)
        )
        return blocks.applyInArrow(
            score_block, "query_id bigint, vec_id bigint, score bigint, slice int"
        )

    def exact_scores(self, pairs: DataFrame) -> DataFrame:
        """Return the `score` summed over all slices for each distinct (`query_id`, `vec_id`) pair."""
        join_keys = ["query_id", "candidate_block"]
        requests = aggregate_by(
            with_columns(pairs, candidate_block=self._candidate_block),
            join_keys,
            wanted="collect_set(vec_id)",
        )
        return aggregate_by(
            self.entries(_requested_mask, requests, join_keys),
            _PAIR_KEYS,
            score="sum(score)",
        )


def _block_id(id_expr: Sql, n_blocks: int) -> Sql:
    return f"int(pmod(xxhash64({id_expr}), {n_blocks}))"


def _top_n_per_group(
    rows: DataFrame, partition_by: Sql, order: Sql, count: int
) -> DataFrame:
    """Keep the top `count` rows per group. Spark also applies the limit before the shuffle, which avoids skew."""
    return with_columns(
        rows, rank=f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order})"
    ).filter(f"rank <= {count}")


def _top_scores(
    scores: DataFrame, count: int, partition_by: Sql = "query_id"
) -> DataFrame:
    return _top_n_per_group(scores, partition_by, "score DESC, vec_id", count)


def _kth_scores(scores: DataFrame, k: int) -> DataFrame:
    """Return each query's k-th best score as `floor`, with its candidate id as `floor_id`.

    Queries with fewer than `k` scores are omitted, as all their candidates have already been scored.
    """
    return select_columns(
        _top_scores(scores, k).filter(f"rank = {k}"),
        "query_id",
        floor="score",
        floor_id="vec_id",
    )


def _select_entries(
    queries: pa.Table, candidates: pa.Table, selector: EntrySelector
) -> Iterator[pa.RecordBatch]:
    if not len(queries) or not len(candidates):
        return
    left, right, ids = (
        _to_matrix(queries["part"]),
        _to_matrix(candidates["part"]),
        candidates["vec_id"].to_numpy(),
    )
    n_dims = min(left.shape[1], right.shape[1])
    # Matrix multiplication is much faster in float64, and is exact as long as every sum stays below 2 ** 53.
    max_sum = (
        int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0)) * n_dims
    )
    left, right = (
        matrix[:, :n_dims].astype(np.float64 if max_sum < 2**53 else np.int64)
        for matrix in (left, right)
    )
    for start in range(0, len(queries), _QUERIES_PER_PRODUCT):
        query_batch = queries.slice(start, _QUERIES_PER_PRODUCT)
        query_ids = query_batch["query_id"].to_numpy()
        scores = (left[start : start + len(query_batch)] @ right.T).astype(np.int64)
        is_self_match = query_ids[:, None] == ids
        scores[is_self_match] = _NO_SCORE
        rows, columns = np.nonzero(selector(query_batch, ids, scores) & ~is_self_match)
        yield pa.record_batch(
            [query_ids[rows], ids[columns], scores[rows, columns]], _ENTRY_SCHEMA
        )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lists = vectors.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix


def _top_n_mask(
    queries: pa.Table, ids: np.ndarray, scores: np.ndarray, length: int
) -> np.ndarray:
    cutoff_idx = max(len(ids) - length, 0)
    cutoff = np.partition(scores, cutoff_idx, axis=1)[:, cutoff_idx, None]
    above, tied = scores > cutoff, scores == cutoff
    return above | tied & (
        tied.cumsum(axis=1, dtype=np.int32) <= length - above.sum(axis=1, keepdims=True)
    )


def _cutoff_mask(
    queries: pa.Table, ids: np.ndarray, scores: np.ndarray, slices: int
) -> np.ndarray:
    """Select scores that meet the per-slice cutoff. Ids above `floor_id` lose ties, so they must total `floor + 1`."""
    floor = queries["floor"].to_numpy()[:, None]
    floor_id = queries["floor_id"].to_numpy()[:, None]
    return scores >= np.where(ids > floor_id, floor // slices + 1, -(-floor // slices))


def _requested_mask(
    queries: pa.Table, ids: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    requested_ids = queries["wanted"].combine_chunks()
    mask = np.zeros(scores.shape, bool)
    rows = np.repeat(
        np.arange(len(requested_ids)), requested_ids.value_lengths().to_numpy()
    )
    mask[rows, np.searchsorted(ids, requested_ids.flatten().to_numpy())] = True
    return mask
