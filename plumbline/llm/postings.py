"""Find keys with more than one owner at scale. These are the only keys a similarity join needs to consider.

Postings are arrays with keys in row 0 and owners in row 1. They are shuffled as packed binary chunks, costing about
eight bytes rather than one row per posting, into buckets sized to fit roughly one sort.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plumbline.llm.batches import Blocks, map_arrow_blocks, mix64, init_worker
from plumbline.operators.frames import union_by_name
from plumbline.session import MAX_SHUFFLE_PARTITIONS
from plumbline.sources.scratch import Scratch

POSTINGS_PER_SORT = 2**20
# Limit the chunks per batch so that they stay large. Higher bucket counts take multiple shuffle hops.
MAX_FAN_OUT = 2**14
_PACKED_POSTINGS_SCHEMA = "bucket int, proven boolean, postings binary"
_KEYS_BY_OWNER_SCHEMA = "owner bigint, keys array<bigint>"

KeyExtractor = Callable[[pa.RecordBatch], pa.ListArray]
# Splits postings into those to shuffle by key, sorted by the key's high 32 bits, and those that can skip that shuffle.
PostingPruner = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def find_shared_keys(
    rows: DataFrame, extract_keys: KeyExtractor, estimated_postings: int
) -> DataFrame:
    """Return each `owner` with the `keys` it shares with another owner. Owners with no shared keys are omitted.

    `rows` must have a unique bigint `owner`. `extract_keys` returns the distinct 64-bit hashes of each row in a block,
    about `estimated_postings` overall. Postings are partitioned by key until proven shared, then by owner. Two postings
    in a batch prove the key shared for the rest of that batch, so a hot key is never collected in one task.
    """
    plan = _ShufflePlan(rows, estimated_postings, _keep_two_per_key)

    def route_shared(postings: np.ndarray, proven: np.ndarray) -> pa.Table:
        key_order = np.argsort(postings[0])
        duplicates = np.flatnonzero(np.diff(postings[0, key_order]) == 0)
        proven[key_order[duplicates]] = proven[key_order[duplicates + 1]] = True
        return plan.first_hop(postings.compress(proven, axis=1), proven[proven])

    shared = plan.on_arrival(
        plan.parcels(rows, extract_keys), route_shared, _PACKED_POSTINGS_SCHEMA
    )
    return plan.on_arrival(shared, _keys_by_owner, _KEYS_BY_OWNER_SCHEMA)


def find_matching_keys(
    passes: Sequence[tuple[DataFrame, KeyExtractor]],
    postings_per_pass: int,
    thin: PostingPruner,
    match: Callable[[np.ndarray], np.ndarray],
    scratch: Scratch,
) -> DataFrame:
    """Like `find_shared_keys`, but with a custom match rule and the result materialized in `scratch`.

    Each pass joins about `postings_per_pass` keys from its rows. Keys with the same high 32 bits are co-located, and
    `match` returns the matching postings among them. Postings split off by `thin` also count as matches. Duplicates
    may occur within or across passes, but each owner's keys are deduplicated.
    """
    first_df, _ = passes[0]
    plan = _ShufflePlan(first_df, postings_per_pass, thin)

    def route_matches(postings: np.ndarray, proven: np.ndarray) -> pa.Table:
        candidates, confirmed = _split_by_mask(postings, proven)
        matches = np.hstack([match(candidates), confirmed])
        return plan.first_hop(matches, np.ones(matches.shape[1], bool))

    with Scratch(first_df.sparkSession, quick=True) as staging:
        match_dfs = [
            staging.store(
                plan.on_arrival(
                    plan.parcels(*pass_args), route_matches, _PACKED_POSTINGS_SCHEMA
                )
            )
            for pass_args in passes
        ]
        return scratch.store(
            plan.on_arrival(
                union_by_name(match_dfs), _keys_by_owner, _KEYS_BY_OWNER_SCHEMA
            )
        )


class _ShufflePlan:
    """The bucket count and shuffle hops needed to partition about `estimated_postings` postings from `rows`."""

    def __init__(self, rows: DataFrame, estimated_postings: int, thin: PostingPruner):
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self.buckets = max(-(-estimated_postings // POSTINGS_PER_SORT), num_partitions)
        strides = [1]
        while strides[0] * MAX_FAN_OUT < self.buckets:
            strides.insert(0, strides[0] * MAX_FAN_OUT)
        hops = (
            partial(_route_postings, buckets=self.buckets, stride=stride, thin=thin)
            for stride in strides
        )
        self.first_hop, *self.further_hops = hops

    def parcels(self, rows: DataFrame, extract_keys: KeyExtractor) -> DataFrame:
        def route_batches(blocks: Blocks) -> Blocks:
            for postings in _batch_postings(blocks, extract_keys):
                yield from self.first_hop(
                    postings, np.zeros(postings.shape[1], bool)
                ).to_batches()

        return map_arrow_blocks(rows, route_batches, _PACKED_POSTINGS_SCHEMA)

    def on_arrival(
        self, chunks: DataFrame, func: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        for hop in self.further_hops:
            chunks = _map_buckets(chunks, self.buckets, hop, _PACKED_POSTINGS_SCHEMA)
        return _map_buckets(chunks, self.buckets, func, schema)


def _batch_postings(blocks: Blocks, extract_keys: KeyExtractor) -> Iterator[np.ndarray]:
    buffer = []
    for block in blocks:
        keys = extract_keys(block)
        owners = np.repeat(block["owner"].to_numpy(), keys.value_lengths().to_numpy())
        buffer.append(np.stack([keys.flatten().to_numpy(), owners]).view(np.uint64))
        if sum(postings.shape[1] for postings in buffer) >= POSTINGS_PER_SORT:
            yield np.hstack(buffer)
            buffer = []
    if buffer:
        yield np.hstack(buffer)


def _split_by_mask(
    postings: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the postings where `mask` is false, then those where it is true."""
    if not mask.any():
        return postings, postings[:, :0]
    return postings.compress(~mask, axis=1), postings.compress(mask, axis=1)


def _keep_two_per_key(postings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    by_key = postings.take(np.argsort(postings[0]), axis=1)
    is_excess = np.zeros(by_key.shape[1], bool)
    is_excess[2:] = by_key[0, 2:] == by_key[0, :-2]
    return _split_by_mask(by_key, is_excess)


def _route_postings(
    postings: np.ndarray,
    proven: np.ndarray,
    buckets: int,
    stride: int,
    thin: PostingPruner,
) -> pa.Table:
    """Pack postings into chunks, routing each posting to the range of `stride` buckets that contains its target bucket."""
    by_key, by_owner = _split_by_mask(postings, proven)
    by_key, excess = thin(by_key)
    by_owner = np.hstack([by_owner, excess])
    by_owner = by_owner.take(np.argsort(mix64(by_owner[1])), axis=1)
    # Spread batches across the range by content hash, so that task retries are deterministic.
    offset = int(mix64(postings).sum()) % stride if stride > 1 else 0

    def assign_buckets(hashes: np.ndarray) -> np.ndarray:
        target = (
            (hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
        ).astype(np.int32)
        return target - target % stride + offset if stride > 1 else target

    routes = (by_key, by_key[0], False), (by_owner, mix64(by_owner[1]), True)
    return pa.concat_tables(
        _pack_postings(subset, assign_buckets(hashes), is_proven)
        for subset, hashes, is_proven in routes
    )


def _pack_postings(postings: np.ndarray, buckets: np.ndarray, proven: bool) -> pa.Table:
    """Pack each run of equal bucket IDs into one row. Bytes are grouped by significance to improve compression."""
    bounds = np.flatnonzero(np.diff(buckets, prepend=-1, append=-1))
    planes = postings.view(np.uint8).reshape(2, -1, 8).transpose(0, 2, 1)
    # Without the copy, `tobytes` would read the non-contiguous slice one byte at a time.
    chunks = pa.array(
        [planes[:, :, start:end].copy().tobytes() for start, end in pairwise(bounds)],
        pa.binary(),
    )
    return pa.table(
        {
            "bucket": buckets[bounds[:-1]],
            "proven": np.full(len(chunks), proven),
            "postings": chunks,
        }
    )


def _unpack_postings(chunks: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode `_pack_postings` rows into postings and their `proven` mask."""
    arrays = [
        np.frombuffer(chunk.as_buffer(), np.uint8).reshape(2, 8, -1)
        for chunk in chunks["postings"]
    ]
    planes = np.concatenate(arrays, axis=2)
    postings = np.empty((2, planes.shape[2], 8), np.uint8)
    for byte_index in range(8):
        postings[:, :, byte_index] = planes[:, byte_index]
    proven = np.repeat(
        chunks["proven"].to_numpy(), [array.shape[2] for array in arrays]
    )
    return postings.view(np.uint64)[:, :, 0], proven


def _map_buckets(
    chunks: DataFrame, buckets: int, func: Callable[..., pa.Table], schema: str
) -> DataFrame:
    """Call `func` with each bucket's postings and a mask of those already proven shared."""

    def process_bucket(bucket: pa.Table) -> pa.Table:
        init_worker()
        return func(*_unpack_postings(bucket))

    partitioned = chunks.repartitionById(min(buckets, MAX_SHUFFLE_PARTITIONS), "bucket")
    return partitioned.groupBy("bucket").applyInArrow(process_bucket, schema)


def _dedupe_postings(postings: np.ndarray) -> np.ndarray:
    """Deduplicate postings. Sorting by a combined hash of key and owner is several times faster than sorting by both."""
    ordered = postings.take(np.argsort(mix64(postings[0]) + postings[1]), axis=1)
    return ordered.compress(
        np.diff(ordered, prepend=~ordered[:, :1]).any(axis=0), axis=1
    )


def _keys_by_owner(postings: np.ndarray, proven: np.ndarray) -> pa.Table:
    keys, owners = _dedupe_postings(postings).view(np.int64)
    order = np.argsort(owners)
    unique_owners, starts = np.unique(owners[order], return_index=True)
    return pa.table(
        {
            "owner": unique_owners,
            "keys": pa.ListArray.from_arrays(
                np.append(starts, len(order)), keys[order]
            ),
        }
    )
