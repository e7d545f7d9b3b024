"""A keyed table on plain Parquet that applies each micro-batch's upserts exactly once."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from plumbline.functions.labels import is_in
from plumbline.operators.dedupe import keep_first
from plumbline.operators.frames import (
    Keys,
    select_columns,
    with_columns,
    key_list,
    create_literal_df,
)
from plumbline.sources.versions import Version

# Limits the manifest, which lists every part of every bucket, to a few megabytes.
MAX_BUCKETS = 1024


class UpsertTable:
    """A merge-on-read table hash-bucketed on `bucket_by`, a subset of the keys. Reads return the latest row per key.

    Each batch appends its changed rows as a new part in every affected bucket. A bucket that exceeds `max_parts` is
    compacted into a single part. Other buckets are neither read nor written. The bucket count is set at table creation
    from the session's shuffle partitions, capped at `MAX_BUCKETS`. The batch ID is committed with the rows, so a batch
    that Spark replays after a restart is skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Keys,
        schema: StructType,
        bucket_by: Keys = (),
        max_parts: int = 32,
    ):
        self._spark = spark
        self._keys = key_list(keys)
        self._schema = schema
        self._max_parts = max_parts
        self._next = Version.resume(spark, root)
        default_buckets = min(
            int(spark.conf.get("spark.sql.shuffle.partitions")), MAX_BUCKETS
        )
        buckets = self._next.properties.setdefault("buckets", default_buckets)
        self._bucket = f"string(pmod(xxhash64({', '.join(key_list(bucket_by or keys))}), {buckets}))"

    def merge(self, updates: DataFrame, batch_id: int) -> None:
        """Upsert `updates`, which must have at most one row per key. Already committed batches are skipped."""
        if batch_id <= self._next.properties.get("batch_id", -1):
            return
        self._add_parts("changes", updates, batch_id)
        to_compact = [
            bucket
            for bucket, table in self._next.tables.items()
            if len(table.paths) > self._max_parts
        ]
        if to_compact:
            compacted_df = self._newest(self._parts(to_compact))
            for bucket in to_compact:
                del self._next.tables[bucket]
            self._add_parts("folded", compacted_df, batch_id)
        self._next.properties["batch_id"] = batch_id
        self._next.commit()
        self._next = self._next.successor()

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        df = self._parts(self._next.tables)
        needs_dedupe = any(len(table.paths) > 1 for table in self._next.tables.values())
        return self._newest(df) if needs_dedupe else df.select(*self._schema.names)

    def rows_for(self, lookup_df: DataFrame) -> DataFrame:
        """Return the latest rows matching `lookup_df` on the key columns it has, which must include `bucket_by`."""
        keys = [key for key in self._keys if key in lookup_df.columns]
        matched_buckets = []
        if self._next.tables:
            buckets = select_columns(lookup_df, bucket=self._bucket).filter(
                is_in("bucket", self._next.tables)
            )
            matched_buckets = [row.bucket for row in buckets.distinct().collect()]
        return self._newest(
            self._parts(matched_buckets).join(
                lookup_df.select(*keys).distinct(), keys, "left_semi"
            )
        )

    def _add_parts(self, name: str, df: DataFrame, batch_id: int) -> None:
        bucketed_df = select_columns(
            df, *self._schema.names, _batch=f"{batch_id}L", bucket=self._bucket
        )
        self._next.append_split(name, bucketed_df.hint("rebalance", "bucket"), "bucket")

    def _parts(self, buckets: Iterable[str]) -> DataFrame:
        if buckets:
            return self._next.read(*buckets)
        return with_columns(
            create_literal_df(self._spark, [], self._schema.toNullable().toDDL()),
            _batch="0L",
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        return keep_first(df, self._keys, ["-_batch"]).select(*self._schema.names)
