"""Skew handling for pairwise comparisons within groups that may be too large for one task.

An oversized group is split into parts, and each pair of parts forms a tile, so any two members are compared in exactly
one tile. A small group is a single tile. Processing a tile returns per-member results, never the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plumbline.functions import Sql
from plumbline.llm.batches import Blocks, map_arrow_blocks
from plumbline.operators.frames import select_columns, with_columns, aggregate_by
from plumbline.operators.joins import lookup_with_key_counts
from plumbline.sources.scratch import Scratch

_TILE_KEYS = ("group", "low_part", "high_part")


def assign_tiles(
    members: DataFrame,
    weight: Sql,
    capacity: int,
    scratch: Scratch,
    clique: Sql = "bigint(NULL)",
) -> DataFrame:
    """Replicate each member of a bigint `group` to every tile of its `part`, adding `low_part` and `high_part`.

    Members are hash-partitioned by `owner` into parts with a total weight of at most roughly `capacity`. Members of
    the same `clique` need not be compared, so an oversized group's largest clique by weight gets dedicated parts that
    are not paired with each other. An oversized group that consists of a single clique produces no tiles.
    """

    def count_parts(total_weight: Sql, n_members: Sql) -> Sql:
        return f"int(least(ceil(({total_weight}) / {capacity}), {n_members}))"

    clique_stats = aggregate_by(
        with_columns(members, clique=clique),
        ["group", "clique"],
        weight=f"sum({weight})",
        size="count(*)",
    )
    largest_clique = "max(if(clique IS NULL, struct(0L AS weight, 0L AS size, clique), struct(weight, size, clique)))"
    oversized_groups = select_columns(
        aggregate_by(
            clique_stats,
            "group",
            total="sum(weight)",
            count="sum(size)",
            main=largest_clique,
        ).filter(f"total > {capacity}"),
        "group",
        "total",
        main_clique="main.clique",
        clique_parts=count_parts("main.weight", "main.size"),
        open_parts=count_parts("total - main.weight", "count - main.size"),
    )
    with_part_counts = lookup_with_key_counts(
        members, scratch.store(oversized_groups), "group", "total"
    ).fillna({"open_parts": 1, "clique_parts": 0})
    in_clique = f"{clique} = main_clique"
    owner_hash = "xxhash64(owner)"
    replicated = with_columns(
        with_part_counts.filter("open_parts > 0"),
        part=f"int(if({in_clique}, open_parts + pmod({owner_hash}, clique_parts), pmod({owner_hash}, open_parts)))",
        other=f"explode(sequence(0, open_parts - 1 + if({in_clique}, 0, clique_parts)))",
    )
    return select_columns(
        replicated,
        *members.columns,
        "part",
        low_part="least(part, other)",
        high_part="greatest(part, other)",
    )


def assign_diagonal_tiles(
    members: DataFrame, total_column: str, capacity: int
) -> DataFrame:
    """Assign each member to a single tile, so it is compared only within its own part of the `group`.

    `total_column` holds the group's total weight, or null for a small group, and is dropped from the result.
    """
    part = f"int(pmod(xxhash64(owner, group), ceil(coalesce({total_column}, 1) / {capacity})))"
    return with_columns(members, low_part=part, high_part=part).drop(total_column)


def map_tiles(
    tiles: DataFrame,
    order: Sequence[str],
    work: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Call `work` with each batch of complete tiles and their boundary offsets. Each tile is sorted by `order`.

    Tiles are batched because most have only two or three rows, so per-tile call overhead would dominate.
    """

    def process_partition(blocks: Blocks) -> Blocks:
        for block in _rebatch_by_tile(blocks):
            yield work(
                block, np.concatenate([[0], _tile_boundaries(block), [len(block)]])
            )

    # A tile's compute cost is not proportional to its size in bytes, so small partitions must not be coalesced.
    n_partitions = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return map_arrow_blocks(
        tiles.repartition(n_partitions, *_TILE_KEYS).sortWithinPartitions(
            *_TILE_KEYS, *order
        ),
        process_partition,
        schema,
    )


def _rebatch_by_tile(blocks: Blocks) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for block in blocks:
        last_row = [buffered[-1:] for buffered in buffer[-1:]]
        boundaries = _tile_boundaries(pa.concat_batches([*last_row, block])) - len(
            last_row
        )
        if len(boundaries):
            yield pa.concat_batches([*buffer, block[: boundaries[-1]]])
            buffer, block = [], block[boundaries[-1] :]
        buffer.append(block)
    if buffer:
        yield pa.concat_batches(buffer)


def _tile_boundaries(block: pa.RecordBatch) -> np.ndarray:
    return 1 + np.flatnonzero(
        np.any([np.diff(block[column].to_numpy()) for column in _TILE_KEYS], axis=0)
    )
