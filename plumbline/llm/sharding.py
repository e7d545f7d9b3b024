"""A reproducible shuffle into shards, in which each row's place is computed and not drawn.

Rows are numbered 0 to n - 1 in a fixed order. A keyed Feistel network permutes the smallest square range that holds
these numbers, and a number that lands beyond n - 1 walks on along its cycle until it is back inside (Black and
Rogaway, "Ciphers with Arbitrary Finite Domains", 2002). Only built-in functions are used.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions import Sql
from plumbline.llm.documents import pack_documents, unpack_documents
from plumbline.operators.frames import with_columns
from plumbline.operators.ranking import add_row_numbers

FEISTEL_ROUNDS = 8
DOCUMENT_ORDER = ("doc_id", "crc32(coalesce(text, ''))")


def assign_shards(
    rows: DataFrame, shards: int, seed: int = 0, order: Sequence[Sql] = DOCUMENT_ORDER
) -> DataFrame:
    """The rows with `shard` and `slot`, which replace any columns of those names.

    Slots count from 0 without gaps, and the shards' row counts differ by at most one. The result depends on the
    seed and on the rows' ranks by `order`, nulls first, but not on how they are partitioned. Rows that tie get
    different places, in no promised order among themselves. An empty table gives an empty result.
    """
    if shards < 1:
        raise ValueError(f"cannot make {shards} shards")
    keys = {f"key_{index}": formula for index, formula in enumerate(order)}
    # The serial lets a range border fall inside a large group of tied rows.
    numbered = add_row_numbers(
        pack_documents(rows, **keys, serial="monotonically_increasing_id()"),
        [*keys, "serial"],
        "number",
    )
    placed = permute(
        with_columns(numbered, place="number - 1"), "place", numbered.count(), seed
    )
    shard = F.expr(f"int(place % {shards})")
    slot = F.expr(f"place DIV {shards}")
    return unpack_documents(
        placed.select(
            F.col("doc").withField("shard", shard).withField("slot", slot).alias("doc")
        )
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write a new Parquet folder per shard, whose files, taken in order of name, hold the rows in order of slot."""
    assigned.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def permute(
    rows: DataFrame, column: str, count: int, seed: int, inverse: bool = False
) -> DataFrame:
    """Replace `column`, a number below `count`, by its image. The inverse tells which row number a place holds."""
    side = math.isqrt(max(count - 1, 0)) + 1
    stepped = with_columns(rows, **{column: _feistel(column, side, seed, inverse)})
    # A walk meets each number beyond the range at most once. These are fewer than twice the side, as are the walkers.
    steps = f"sequence(0L, {side * side - count}L)"
    walk = f"aggregate({steps}, {column}, (at, step) -> if(at < {count}L, at, {_feistel('at', side, seed, inverse)}))"
    return with_columns(
        stepped, **{column: f"if({column} < {count}L, {column}, {walk})"}
    )


def _feistel(number: Sql, side: int, seed: int, inverse: bool) -> Sql:
    """A permutation of the numbers below `side` squared, whose two halves are their digits in base `side`."""

    def halves(high: Sql, low: Sql) -> Sql:
        return f"named_struct('high', {high}, 'low', {low})"

    def noise(half: Sql) -> Sql:
        return f"pmod(xxhash64({seed}L, turn, {half}), {side}L)"

    if inverse:
        turns = f"sequence({FEISTEL_ROUNDS}, 1)"
        turned = halves(f"pmod(pair.low - {noise('pair.high')}, {side}L)", "pair.high")
    else:
        turns = f"sequence(1, {FEISTEL_ROUNDS})"
        turned = halves("pair.low", f"pmod(pair.high + {noise('pair.low')}, {side}L)")
    start = halves(f"{number} DIV {side}L", f"{number} % {side}L")
    return f"aggregate({turns}, {start}, (pair, turn) -> {turned}, pair -> pair.high * {side}L + pair.low)"
