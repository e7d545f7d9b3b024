"""Spark session setup, the shared working folder, and concurrent submission of independent Spark jobs."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Hot-key rows compress very well, so a skewed partition is slow long before it reaches the default 256 MB.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Above 2,000 partitions Spark tracks only average block sizes, which would hide a hot key from skew handling.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Use a shuffled hash join instead of a sort-merge join when the lookup table's partitions are under this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Let a task write accepted and rejected rows concurrently, without first sorting by the partition column.
    "spark.sql.maxConcurrentOutputFileWriters": "2",
    # A refresh runs a few hundred distinct stages; the default cache of 100 would compile many of them twice.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Let stages that differ only in their codegen stage ID share one compiled class.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Settings that avoid sorts and recompilation during a build, do not affect results, and can be set at runtime.
BUILD_SETTINGS = (
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold",
    "spark.sql.maxConcurrentOutputFileWriters",
    "spark.sql.codegen.useIdInClassName",
)

MAX_CONCURRENT_JOBS = 16
# Parquet rows take about three times their stored size in a shuffle, so this gives partitions of roughly 400 MB.
STORED_BYTES_PER_PARTITION = 128 * 2**20
# Beyond this, shuffle blocks get so small that it is cheaper to let larger partitions spill.
MAX_SHUFFLE_PARTITIONS = 100_000

_MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
_checkpoint_dir_lock = threading.Lock()


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with this library's settings. `master` defaults to the one set by spark-submit."""
    builder = SparkSession.builder.appName("plumbline").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def apply_build_settings(spark: SparkSession) -> None:
    """Apply `BUILD_SETTINGS` to an existing session without overriding explicitly set values."""
    for key in BUILD_SETTINGS:
        spark.conf.set(key, spark.conf.get(key, SETTINGS[key]))


def allow_concurrent_file_writers(spark: SparkSession, num_writers: int) -> None:
    """Increment the concurrent writer limit if it equals `num_writers`, as Spark falls back to sorting at the limit."""
    if int(spark.conf.get(_MAX_FILE_WRITERS_CONF)) == num_writers:
        spark.conf.set(_MAX_FILE_WRITERS_CONF, num_writers + 1)


def scale_shuffle_partitions(spark: SparkSession, stored_bytes: int) -> None:
    """Increase the shuffle partition count to suit a table of `stored_bytes`. AQE coalesces small partitions."""
    target_partitions = min(
        stored_bytes // STORED_BYTES_PER_PARTITION, MAX_SHUFFLE_PARTITIONS
    )
    if target_partitions > int(spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set("spark.sql.shuffle.partitions", target_partitions)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach: `spark.checkpoint.dir`.

    Only a single-machine session may do without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if sc.getCheckpointDir() is None:
            if not configured_dir and sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that every executor can reach"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="plumbline-"))
        return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return `out_dir` if provided, otherwise a unique path inside the shared folder."""
    return (
        str(out_dir).rstrip("/")
        if out_dir
        else f"{get_shared_folder(spark)}/plumbline-{uuid.uuid4().hex}"
    )


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def parallel_map(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `func` to the items concurrently, so that small jobs use the task slots a large job leaves idle."""
    items = list(items)
    if len(items) < 2:
        return [func(item) for item in items]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *funcs: Callable[[], Result]) -> list[Result]:
    """Call the functions concurrently and return their results in argument order."""
    return parallel_map(spark, lambda func: func(), funcs)
