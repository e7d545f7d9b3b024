"""Partitioned Parquet writes for high-cardinality columns with few rows per partition.

On a mounted file system, Hadoop spawns processes to set each file's permissions, and the driver then moves the
files into place sequentially. Writing directly from the tasks with Arrow avoids both costs.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import groupby
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from plumbline.operators.joins import find_skewed_keys


def write_small_partitions(df: DataFrame, path: str, key_col: str) -> None:
    """Write `df` to the new folder `path`, partitioned by `key_col`, whose values must be non-null and path-safe.

    Skewed keys use Spark's writer, which can split them across tasks. If the path is not on a mounted file system,
    all keys use Spark's writer.
    """
    spark = df.sparkSession
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target = (
        target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
        .makeQualified(target)
        .toUri()
    )
    local_path = target.getPath() if target.getScheme() == "file" else None
    use_spark_writer = (
        (find_skewed_keys(df, key_col) or "false") if local_path else "true"
    )
    df.filter(use_spark_writer).hint("rebalance", key_col).write.parquet(
        path, partitionBy=key_col
    )
    if not local_path:
        return

    def split_by_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, pa.RecordBatch]]:
        for batch in batches:
            runs = pc.run_end_encode(batch[key_col])
            rows = batch.drop_columns([key_col])
            ends = runs.run_ends.to_pylist()
            for value, start, end in zip(runs.values.to_pylist(), [0, *ends], ends):
                yield value, rows[start:end]

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (value, schema), chunks in groupby(
            split_by_key(batches), lambda chunk: (chunk[0], chunk[1].schema)
        ):
            temp_path = Path(local_path, f"{key_col}={value}", f".{uuid.uuid4().hex}")
            temp_path.parent.mkdir(exist_ok=True)
            with pq.ParquetWriter(temp_path, schema, store_schema=False) as writer:
                for _, rows in chunks:
                    writer.write_batch(rows)
            # Each partition has a single file with a fixed name, so task retries are idempotent.
            temp_path.replace(temp_path.with_name("part-00000.snappy.parquet"))
        yield from ()

    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    small_df = (
        df.filter(f"NOT ({use_spark_writer})")
        .repartition(num_partitions, key_col)
        .sortWithinPartitions(key_col)
    )
    small_df.mapInArrow(write_batches, "nothing int").collect()
