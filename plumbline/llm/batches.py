"""Run Python functions over a partition in Arrow blocks of bounded size."""

from __future__ import annotations

import gc
import io
import sys
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from plumbline.session import get_shared_folder
from plumbline.sources.files import Folder

Blocks = Iterable[pa.RecordBatch]

# Intermediate arrays are many times larger than the input text; small blocks keep them in the CPU cache.
BLOCK_BYTES = 2**20
_MAX_REUSED_BYTES = 31 * 2**20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_shipped_to: set[str] = set()
_shipping_lock = threading.Lock()


def map_arrow_blocks(
    df: DataFrame, func: Callable[[Blocks], Blocks], schema: str
) -> DataFrame:
    """Apply `mapInArrow` over blocks of about `BLOCK_BYTES`. Rows are never split, so a large row can exceed that.

    Also caps Spark's Arrow batches, which are held off-heap, at that size unless the session already sets a limit.
    """

    def process_partition(batches: Blocks) -> Blocks:
        yield from func(block for batch in batches for block in _split_batch(batch))
        # The worker is reused and would otherwise hold its peak memory while idle.
        pa.default_memory_pool().release_unused()
        init_worker()

    spark = df.sparkSession
    spark.conf.set(
        _BATCH_BYTES_SETTING, spark.conf.get(_BATCH_BYTES_SETTING, str(BLOCK_BYTES))
    )
    ship_library(spark)
    return df.mapInArrow(process_partition, schema)


def init_worker() -> None:
    """Reduce per-task GC and allocation overhead in a reused Python worker. Call from within a task."""
    _init_worker_once(len(sys.modules))


@cache
def _init_worker_once(modules_loaded: int) -> None:
    # Spark runs GC after each task, and scanning all loaded modules can take longer than a short task.
    gc.collect()
    gc.freeze()
    # After freeing a large allocation, glibc reuses memory for smaller ones instead of mapping new pages per array.
    np.empty(_MAX_REUSED_BYTES, np.uint8)


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors. Skipped if it was loaded from an archive, which they already have."""
    package_dir = Path(__file__).parents[1]
    with _shipping_lock:
        if spark.sparkContext.applicationId in _shipped_to or not package_dir.is_dir():
            return
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w", strict_timestamps=False) as zip_file:
            for module in package_dir.rglob("*.py"):
                zip_file.write(module, module.relative_to(package_dir.parent))
        folder = Folder(spark, get_shared_folder(spark))
        name = f"library/{package_dir.name}-{uuid.uuid4().hex}.zip"
        folder.create(name, archive.getvalue())
        spark.sparkContext.addPyFile(folder.uri(name))
        _shipped_to.add(spark.sparkContext.applicationId)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs with these lengths, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges with these starts and lengths."""
    return np.repeat(starts - lengths_to_offsets(lengths)[:-1], lengths) + np.arange(
        lengths.sum()
    )


def code_points(text: str) -> np.ndarray:
    """Return the text's Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to uint64 values. The multiplier is 2 ** 64 divided by the golden ratio."""
    mixed = values * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    return mixed


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    if batch.nbytes > 1.5 * BLOCK_BYTES and len(batch) > 1:
        yield from _split_batch(batch[: len(batch) // 2])
        yield from _split_batch(batch[len(batch) // 2 :])
    elif len(batch):
        yield batch
