"""Intermediate tables materialized in shared storage, so they survive executor loss."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from plumbline.session import get_shared_folder
from plumbline.sources.files import Folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_writers: WeakKeyDictionary[SparkSession, tuple[int, str | None]] = WeakKeyDictionary()
_writers_lock = threading.Lock()


class Scratch:
    """A temporary folder for one job's intermediate tables, deleted on exit when used as a context manager.

    A low `rows_per_page` lets filters on a table's sort column skip most Parquet pages in each file. `quick` uses
    a lower compression level, trading slightly larger files for faster writes.
    """

    def __init__(
        self, spark: SparkSession, rows_per_page: int | None = None, quick: bool = False
    ):
        self._spark = spark
        self._options = (
            {"parquet.page.row.count.limit": rows_per_page} if rows_per_page else {}
        )
        if quick:
            self._options["parquet.compression.codec.zstd.level"] = 1
        self._shared = Folder(spark, get_shared_folder(spark))
        self._name = f"scratch-{uuid.uuid4().hex}"
        self.path = f"{self._shared.path}/{self._name}"

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as Parquet and read it back. Its shuffle files are cleaned up immediately."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        with _enable_shuffle_cleanup(df.sparkSession):
            df.write.options(**self._options).parquet(path, compression="zstd")
        return self._spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._shared.remove(self._name)


def store(df: DataFrame) -> DataFrame:
    """Materialize `df` with `Scratch.store`, keeping the files so a returned DataFrame can still read them."""
    return Scratch(df.sparkSession).store(df)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable eager cleanup of shuffle files, which Spark otherwise keeps until garbage collection.

    The last active writer restores the original setting.
    """
    with _writers_lock:
        writer_count, original_value = _writers.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP_CONF, None),
        )
        _writers[spark] = (writer_count + 1, original_value)
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _writers_lock:
            writer_count, original_value = _writers.pop(spark)
            if writer_count > 1:
                _writers[spark] = (writer_count - 1, original_value)
            elif original_value is None:
                spark.conf.unset(_SHUFFLE_CLEANUP_CONF)
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_value)
