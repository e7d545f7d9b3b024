"""Skew-tolerant many-to-one joins, and helpers for one-to-one joins."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions import Sql
from plumbline.functions.labels import any_null, quoted
from plumbline.operators.frames import (
    Keys,
    select_columns,
    with_columns,
    key_list,
    union_by_name,
    aggregate_by,
)
from plumbline.sources.scratch import store

# Maximum number of hot keys. A key outside the top N cannot account for more than 1/N of all rows.
HOT_KEYS = 10_000
# Maximum replication factor for a dimension table in a salted lookup.
MAX_SALTS = 32
# Skew threshold: a key with more rows than this is split across tasks.
CROWD = 10_000
# Maximum replicas of a skewed key's parent row, which keeps them few relative to the key's row count.
MAX_SKEW_SALT_BUCKETS = 1000
# Fraction of rows sampled to detect keys that would overload a partition.
KEY_SAMPLE_FRACTION = 0.02
# Maximum number of duplicate key hashes to broadcast, at eight bytes each.
MAX_REPEATED_KEYS = 2**20
# Maximum number of 64-bit words in a broadcast Bloom filter. Each key sets four bits of one word.
FILTER_WORDS = 2**20


def lookup(
    rows: DataFrame,
    parent: DataFrame,
    on: Keys,
    how: str = "left",
    salted: bool = False,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join each row to its parent row, handling skewed join keys.

    No broadcast is forced, because parent tables grow with the data: Spark broadcasts those it measures as small
    and shuffles the rest. Adaptive query execution (AQE) splits a skewed partition only if both sides come
    directly from the join's own shuffles and nothing downstream relies on their partitioning. Aggregating the
    parent by the key just before the join, or grouping by the key right after it, would silently prevent that. The
    key hash is therefore added as an extra join key, which gives the join its own partitioning and makes the
    first sort comparison cheap.

    Rows with a null key never match, so they keep their input distribution. With `salted`, each key's rows are
    distributed across several replicas of its parent row, which splits a hot key even when AQE would not.
    This suits a dimension table, such as jobs or people, that is small relative to `rows`. A broadcastable parent
    is not replicated, and a replicated parent is never broadcast, since Spark's size estimate ignores the replicas.

    A parent as large as `rows`, such as order lines, cannot be fully replicated. Given `key_source`, a cheap
    DataFrame with the keys of `rows`, only the parent rows of keys that are skewed there are replicated. Likewise,
    a salted lookup with `key_source` replicates only the parent rows of keys that would overload a partition.
    """
    keys = key_list(on)
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = f"bigint(hash({', '.join(keys)}))"
    salts = 1
    parent = parent.selectExpr("*", f"{key_hash} AS _key_hash")
    if salted and not _can_broadcast(parent):
        salts = min(partitions, MAX_SALTS)
        if key_source is not None:
            salts = (
                f"if({_sample_skewed_keys(key_source, keys, partitions)}, {salts}, 1)"
            )
        parent = _copied(parent, salts).hint("shuffle_hash")
    elif (
        key_source is not None
        and not _can_broadcast(parent)
        and (is_skewed := find_skewed_keys(key_source, keys))
    ):
        salts = f"if({is_skewed}, {min(partitions, MAX_SKEW_SALT_BUCKETS)}, 1)"
        parent = _copied(parent, salts).hint("merge")
    salt = (
        f"if({any_null(*keys)}, spark_partition_id(), spark_partition_id() % {salts})"
    )
    salted_df = rows.selectExpr("*", f"{key_hash} + {salt} AS _key_hash")
    return salted_df.join(parent, ["_key_hash", *keys], how).drop("_key_hash")


def lookup_with_key_counts(
    rows: DataFrame, parent: DataFrame, on: Keys, count: str
) -> DataFrame:
    """Run a null-safe left `lookup` against a materialized parent whose `count` column holds each key's row count.

    The top `HOT_KEYS` parent rows are broadcast, so their matches need not be co-located. The rows are shuffled
    only if there are more parent rows than that, and rows that already matched keep their input distribution.
    """
    keys = key_list(on)
    value_columns = [column for column in parent.columns if column not in keys]
    key = f"struct({', '.join(keys)})"
    value = f"struct({', '.join(value_columns)})"
    hot_parents = select_columns(
        parent.orderBy(F.desc(count), *keys).limit(HOT_KEYS), _key=key, _parent=value
    )
    joined_df = with_columns(rows, _key=key).join(
        F.broadcast(hot_parents), "_key", "left"
    )
    if parent.count() > HOT_KEYS:
        salted_df = with_columns(
            joined_df,
            _lane="hash(_key) + if(_parent IS NULL, 0L, 1L + spark_partition_id())",
        )
        all_parents = select_columns(
            parent, _key=key, _lane=f"bigint(hash({key}))", _other=value
        )
        # Put the numeric join key first so the join's sorts rarely need to compare the full keys.
        joined_df = with_columns(
            salted_df.join(all_parents, ["_lane", "_key"], "left"),
            _parent="coalesce(_parent, _other)",
        )
    return joined_df.select(*rows.columns, "_parent.*")


def lookup_sparse(
    rows: DataFrame, parent: DataFrame, on: Keys, key_source: DataFrame
) -> DataFrame:
    """Run a salted left `lookup` against a materialized parent that few rows match, without shuffling the rest.

    If the parent is too large to broadcast, a bounded-size Bloom filter is broadcast instead. The rows are then read
    twice, and only those that pass are shuffled. A fuller filter has more false positives but gives the same result.
    """
    if _get_broadcast_threshold(rows) <= 0 or _can_broadcast(
        with_columns(parent, _key_hash="0L")
    ):
        return lookup(rows, parent, on, salted=True, key_source=key_source)
    key_hash = f"xxhash64({', '.join(key_list(on))})"
    word_index = f"pmod({key_hash}, {FILTER_WORDS})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in range(40, 64, 6)
    )
    words_df = aggregate_by(
        select_columns(parent, _word=word_index, _bits=mask),
        "_word",
        _bits="bit_or(_bits)",
    )
    bloom_filter = F.broadcast(store(words_df))
    might_match = F.expr(f"{word_index} = _word AND (({mask}) & ~_bits) = 0")
    candidates, candidate_keys = (
        df.join(bloom_filter, might_match, "left_semi") for df in (rows, key_source)
    )
    joined_df = lookup(candidates, parent, on, salted=True, key_source=candidate_keys)
    return union_by_name([joined_df, rows.join(bloom_filter, might_match, "left_anti")])


def find_skewed_keys(rows: DataFrame, keys: Keys) -> Sql | None:
    """Return a predicate matching the top `HOT_KEYS` keys with more than `CROWD` rows, or None if there are none.

    Only key hashes are counted and collected.
    """
    key_hash = f"xxhash64({', '.join(key_list(keys))})"
    counts_df = aggregate_by(
        select_columns(rows, key=key_hash), "key", copies="count(*)"
    )
    skewed_keys = (
        counts_df.filter(f"copies > {CROWD}")
        .orderBy(F.desc("copies"))
        .limit(HOT_KEYS)
        .collect()
    )
    return (
        f"{key_hash} IN ({', '.join(f'{row.key}L' for row in skewed_keys)})"
        if skewed_keys
        else None
    )


def split_unique_and_duplicates(
    rows: DataFrame, keys: Keys, key_source: DataFrame
) -> tuple[DataFrame, DataFrame] | None:
    """Split `rows`, without shuffling them, into those whose key is unique in `key_source` and the rest.

    Duplicate keys are rare, so their hashes are counted first and then broadcast. Null keys compare equal. Return None
    if there are too many duplicate keys, broadcasts are disabled, or `key_source` is too small to justify the count.
    """
    if _get_broadcast_threshold(rows) <= 0 or _can_broadcast(key_source):
        return None
    key_hash = f"xxhash64({', '.join(key_list(keys))})"
    # Nearly all hashes are distinct, so partial aggregation before the shuffle would only waste memory.
    hashes_df = select_columns(key_source, _repeated=key_hash).repartition("_repeated")
    counts_df = aggregate_by(hashes_df, "_repeated", copies="count(*)")
    duplicate_hashes = store(
        counts_df.filter("copies > 1").select("_repeated").hint("rebalance")
    )
    if duplicate_hashes.count() > MAX_REPEATED_KEYS:
        return None
    broadcast_hashes = F.broadcast(duplicate_hashes)
    is_duplicate = F.expr(f"{key_hash} = _repeated")
    return rows.join(broadcast_hashes, is_duplicate, "left_anti"), rows.join(
        broadcast_hashes, is_duplicate, "left_semi"
    )


def flag_matched_keys(
    rows: DataFrame,
    column: str,
    parents: DataFrame,
    flag: str,
    salted: bool = False,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Add a `flag` column that is true where `column` matches the first column of `parents`, and null otherwise.

    Other columns of `parents` are joined too and must be determined by the key. Duplicate parents never cause fan-out.
    """
    key, *value_columns = parents.columns
    lookup_df = select_columns(
        parents.distinct(), *value_columns, **{column: key, flag: "true"}
    )
    return lookup(rows, lookup_df, column, salted=salted, key_source=key_source)


def flag_matched_keys_without_shuffle(
    rows: DataFrame, column: str, parents: DataFrame, flag: str, key_source: DataFrame
) -> DataFrame | None:
    """Like `flag_matched_keys`, but avoid shuffling `rows` when `parents` is too large to broadcast; else return None.

    Unmatched keys are rare, so they are found with a key-only anti join and broadcast instead of `parents`. Also
    return None if the unmatched keys are too large to broadcast, or if `parents` has additional columns.
    """
    if (
        len(parents.columns) > 1
        or _get_broadcast_threshold(rows) <= 0
        or _can_broadcast(parents)
    ):
        return None
    distinct_keys = key_source.select(column).dropna().distinct()
    unmatched_keys = store(
        distinct_keys.join(parents.toDF(column), column, "left_anti").hint("rebalance")
    )
    if not _can_broadcast(unmatched_keys):
        return None
    joined_df = rows.join(
        F.broadcast(with_columns(unmatched_keys, _unknown="true")), column, "left"
    )
    return select_columns(
        joined_df,
        *rows.columns,
        **{flag: f"if({column} IS NULL OR _unknown, NULL, true)"},
    )


def left_join_all(base_df: DataFrame, dfs: Iterable[DataFrame], on: Keys) -> DataFrame:
    """Left join `base_df` to DataFrames that have at most one row per key. All joins share one partitioning."""
    return reduce(lambda acc, df: acc.join(df, key_list(on), "left"), dfs, base_df)


def require_unique(df: DataFrame, key: str) -> DataFrame:
    """Return `df` with a lazy uniqueness check on `key` that fails on evaluation and reports the duplicate value."""
    message = f"concat({quoted(f'more than one row for {key} ')}, {key})"
    counts_df = with_columns(df, _copies=f"count(*) OVER (PARTITION BY {key})")
    return counts_df.filter(
        F.expr(f"assert_true(_copies = 1, {message}) IS NULL")
    ).drop("_copies")


def _copied(parent: DataFrame, salts: Sql | int) -> DataFrame:
    return with_columns(
        parent, _key_hash=f"explode(sequence(_key_hash, _key_hash + {salts} - 1))"
    )


def _sample_skewed_keys(rows: DataFrame, keys: list[str], partitions: int) -> Sql:
    """Return a predicate matching keys that exceed a quarter of the average rows per partition, based on a sample."""
    key_hash = f"xxhash64({', '.join(keys)})"
    counts_df = aggregate_by(
        select_columns(rows.sample(KEY_SAMPLE_FRACTION, seed=0), key=key_hash),
        "key",
        copies="count(*)",
    )
    threshold = aggregate_by(
        counts_df, share=f"sum(copies) / {4 * partitions}"
    ).scalar()
    skewed_keys = (
        counts_df.filter(F.col("copies") > threshold)
        .orderBy(F.desc("copies"))
        .limit(HOT_KEYS)
        .collect()
    )
    return (
        f"{key_hash} IN ({', '.join(f'{row.key}L' for row in skewed_keys)})"
        if skewed_keys
        else "false"
    )


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _can_broadcast(df: DataFrame) -> bool:
    return (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= _get_broadcast_threshold(df)
    )
