"""Candidate groups for long near-duplicate lines: block on `anchors`, then filter by character counts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plumbline.llm.anchors import Anchors, sharing_a_segment, without_hot_anchors
from plumbline.llm.batches import Blocks, map_arrow_blocks, expand_ranges
from plumbline.llm.edit_distance import (
    COUNT_BINS,
    EditTolerance,
    character_counts,
    edit_distance_lower_bound,
)
from plumbline.llm.postings import find_matching_keys
from plumbline.llm.tiles import map_tiles
from plumbline.operators.frames import (
    select_columns,
    with_columns,
    union_by_name,
    aggregate_by,
)
from plumbline.operators.joins import lookup_with_key_counts
from plumbline.sources.scratch import Scratch

# The keys are larger than the text, so a large corpus joins its length classes in passes that each free their shuffles.
TURNS, POSTINGS_PER_TURN = 4, 2**24
# Keys with more than KEY_CAPACITY lines are too hot for one task. They are detected by sampling 1 in COUNT_EVERY lines.
KEY_CAPACITY, COUNT_EVERY = 2**13, 64
PAIRS_PER_BATCH = 2**14

_SIGNATURE_SCHEMA = "owner bigint, keys array<bigint>, length int, counts binary"


@dataclass(frozen=True)
class LongLineGroups:
    """Groups distinct lines of at least `min_chars` characters so that every near-duplicate pair shares a group."""

    tolerance: EditTolerance
    min_chars: int
    scratch: Scratch

    def members(self, lines: DataFrame) -> DataFrame:
        """Return the rows of `lines` that belong to at least one candidate group, with their `groups`.

        `lines` must be materialized and have `line`, `length` and a unique `owner`. For lines that share a segment,
        only the character counts are shuffled. Lines that pass the count filter are grouped under their lowest
        `owner`, so most segments produce the same group ID.
        """
        anchors = Anchors(self.tolerance, self.min_chars)
        long_lines = lines.filter(f"length >= {self.min_chars}")
        total_chars, max_length = long_lines.selectExpr(
            "sum(length)", "max(length)"
        ).first()
        if not total_chars:
            return with_columns(long_lines, groups="array(owner)").limit(0)
        estimated_postings = total_chars // 3
        num_classes = sum(bound <= max_length for bound in anchors.bounds)
        num_passes = min(
            TURNS, num_classes, estimated_postings // POSTINGS_PER_TURN + 1
        )
        passes = []
        for pass_index in range(num_passes):
            classes = range(pass_index, num_classes, num_passes)
            length_filter = " OR ".join(
                "length BETWEEN {} AND {}".format(*anchors.lengths(class_id))
                for class_id in classes
            )
            passes.append(
                (
                    lines.filter(length_filter).select("owner", "line"),
                    partial(_anchor_keys, anchors, classes),
                )
            )
        matched_keys = find_matching_keys(
            passes,
            estimated_postings // num_passes,
            without_hot_anchors,
            sharing_a_segment,
            self.scratch,
        )
        candidates = self.scratch.store(long_lines.join(matched_keys, "owner"))
        grouped = self.scratch.store(
            aggregate_by(
                self._regroup(candidates), "owner", groups="collect_list(leader)"
            )
        )
        return candidates.drop("keys").join(self._without_subgroups(grouped), "owner")

    def _without_subgroups(self, grouped: DataFrame) -> DataFrame:
        """Return each `owner` with its `groups`, dropping a group if all its lines have the same, lower minimum group."""
        members = select_columns(
            with_columns(grouped, lowest="array_min(groups)"),
            "owner",
            "lowest",
            group="explode(groups)",
        )
        is_subgroup = "min(lowest) = max(lowest) AND min(lowest) <> group"
        group_sizes = aggregate_by(
            members, "group", total="count(*)", is_subgroup=is_subgroup
        )
        subgroups = self.scratch.store(
            group_sizes.filter("is_subgroup").drop("is_subgroup")
        )
        retained = lookup_with_key_counts(members, subgroups, "group", "total").filter(
            "total IS NULL"
        )
        return aggregate_by(retained, "owner", groups="collect_list(group)")

    def _regroup(self, candidates: DataFrame) -> DataFrame:
        """Pair each `owner` with the `leader` of every key where it passes the count filter. Hot keys skip the filter."""
        sample = select_columns(
            candidates.filter(f"pmod(xxhash64(owner), {COUNT_EVERY}) = 0"),
            "owner",
            group="explode(keys)",
        )
        key_counts = aggregate_by(
            sample, "group", total=f"{COUNT_EVERY} * count(*)", leader="min(owner)"
        )
        hot_keys = self.scratch.store(key_counts.filter(f"total > {KEY_CAPACITY}"))
        signatures = map_arrow_blocks(
            candidates.select("owner", "keys", "line"),
            _compute_signatures,
            _SIGNATURE_SCHEMA,
        )
        members = select_columns(
            signatures, "owner", "length", "counts", group="explode(keys)"
        )
        hot_key_dfs = []
        if not hot_keys.isEmpty():
            members = lookup_with_key_counts(members, hot_keys, "group", "total")
            hot_key_dfs.append(
                members.filter("total IS NOT NULL").select("leader", "owner")
            )
            members = members.filter("total IS NULL").drop("total", "leader")
        tiles = with_columns(members, low_part="0", high_part="0")
        filtered = map_tiles(
            tiles,
            ["length"],
            partial(_find_candidates, self.tolerance),
            "leader bigint, owner bigint",
        )
        return union_by_name([filtered, *hot_key_dfs]).distinct()


def search_steps(
    rows: np.ndarray, max_steps: np.ndarray, done: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield growing batches of (rows, steps), from step 1 to each row's `max_steps` or until the caller marks it `done`."""
    step = 1
    while len(rows := rows[(step <= max_steps[rows]) & ~done[rows]]):
        stride = min(step, PAIRS_PER_BATCH // len(rows) + 1)
        counts = np.minimum(stride, max_steps[rows] - step + 1)
        yield np.repeat(rows, counts), expand_ranges(np.full(len(rows), step), counts)
        step += stride


def _anchor_keys(
    anchors: Anchors, classes: range, block: pa.RecordBatch
) -> pa.ListArray:
    return anchors.keys(block["line"], classes, marked=True)


def _compute_signatures(blocks: Blocks) -> Blocks:
    for block in blocks:
        lines = block["line"].to_pylist()
        lengths = pa.array(map(len, lines), pa.int32())
        counts = [row.tobytes() for row in character_counts(lines)]
        yield pa.record_batch(
            {
                "owner": block["owner"],
                "keys": block["keys"],
                "length": lengths,
                "counts": counts,
            }
        )


def _find_candidates(
    tolerance: EditTolerance, block: pa.RecordBatch, bounds: np.ndarray
) -> pa.RecordBatch:
    """Find lines whose character counts allow a match in their tile. The vectorized scan stops at each line's first hit."""
    owners = block["owner"].to_numpy()
    lengths = block["length"].to_numpy()
    tile_sizes = np.diff(bounds)
    counts = np.frombuffer(
        b"".join(block["counts"].to_numpy(zero_copy_only=False)), np.int8
    ).reshape(-1, COUNT_BINS)
    tile_ids = np.repeat(np.arange(len(tile_sizes)), tile_sizes)
    max_edits = tolerance.edits(lengths)
    # Each tile is sorted by length, so the lines within the length tolerance form a contiguous window.
    sort_key = tile_ids << 33 | lengths
    window_start = np.searchsorted(sort_key, sort_key - max_edits)
    window_size = (
        np.searchsorted(sort_key, sort_key + max_edits, "right") - window_start
    )
    is_candidate = np.zeros(len(block), bool)
    for rows, steps in search_steps(
        np.arange(len(block)), window_size - 1, is_candidate
    ):
        others = (
            window_start[rows] + (rows - window_start[rows] + steps) % window_size[rows]
        )
        may_match = edit_distance_lower_bound(
            counts, lengths, rows, others
        ) <= np.minimum(max_edits[rows], max_edits[others])
        is_candidate[rows[may_match]] = is_candidate[others[may_match]] = True
    leaders = np.minimum.reduceat(
        np.where(is_candidate, owners, owners.max()), bounds[:-1]
    )
    return pa.record_batch({"leader": leaders[tile_ids], "owner": owners}).filter(
        is_candidate
    )
