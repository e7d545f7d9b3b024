"""Versioned output folders with atomic commits.

A job writes its tables to a new subfolder and then commits a small manifest that lists them. Readers use the
latest manifest, so an interrupted or failed job never exposes partial writes, and replacing a table never
deletes a file. Cleanup of old versions is left to the storage retention policy.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from plumbline.session import allow_concurrent_file_writers
from plumbline.sources.files import Folder
from plumbline.sources.small_folders import write_small_partitions

_COMMITS_DIR = "_commits"
_MANIFEST_NAME = re.compile(r"(\d+)\.json")


@dataclass(frozen=True)
class StoredTable:
    """A table's Parquet paths, relative to the root, and its schema."""

    paths: tuple[str, ...]
    schema: StructType


class Version:
    """A snapshot of an output folder: tables, other named outputs and properties. Assumes one writer at a time."""

    def __init__(self, spark: SparkSession, root: Folder, number: int):
        self.spark = spark
        self.tables: dict[str, StoredTable] = {}
        self.outputs: dict[str, str] = {}
        self.properties: dict[str, object] = {}
        self._root = root
        self._number = number
        self._subfolder = f"v{number:06d}-{uuid.uuid4().hex[:8]}"

    @classmethod
    def begin(cls, spark: SparkSession, root: str) -> Version:
        """Start an empty version that replaces the contents of `root` once committed."""
        folder = Folder(spark, root)
        return cls(spark, folder, _get_latest_version_number(folder) + 1)

    @classmethod
    def latest(cls, spark: SparkSession, root: str) -> Version | None:
        """Load the latest committed version of `root`, or return None if there is none."""
        folder = Folder(spark, root)
        number = _get_latest_version_number(folder)
        if number == 0:
            return None
        manifest = json.loads(folder.read(_manifest_name(number)))
        version = cls(spark, folder, number)
        version.outputs, version.properties = (
            manifest["outputs"],
            manifest["properties"],
        )
        for name, table in manifest["tables"].items():
            version.tables[name] = StoredTable(
                tuple(table["paths"]), StructType.fromJson(table["schema"])
            )
        return version

    @classmethod
    def resume(cls, spark: SparkSession, root: str) -> Version:
        """Start a version from the latest commit in `root`, or an empty first version if there are no commits."""
        latest = cls.latest(spark, root)
        return latest.successor() if latest else cls.begin(spark, root)

    def successor(self) -> Version:
        """Create the next version, inheriting this one's tables, outputs and properties. No data is copied."""
        version = Version(self.spark, self._root, self._number + 1)
        version.tables, version.outputs, version.properties = map(
            dict, (self.tables, self.outputs, self.properties)
        )
        return version

    def new_output(self, name: str) -> str:
        """Register the output `name` and return a path the caller can write to in any format."""
        self.outputs[name] = self._relative(name)
        return self.output(name)

    def output(self, name: str) -> str:
        """Return the path of the output `name`."""
        return f"{self._root.path}/{self.outputs[name]}"

    def locations(self) -> dict[str, str]:
        """Return the path of each output and table. Multiple paths for a table are comma-separated."""
        parts = {name: (path,) for name, path in self.outputs.items()} | {
            n: t.paths for n, t in self.tables.items()
        }
        return {
            name: ",".join(f"{self._root.path}/{path}" for path in paths)
            for name, paths in parts.items()
        }

    def read(self, name: str, *other_names: str) -> DataFrame:
        """Read one or more tables with the same schema into a single DataFrame."""
        schema = self.tables[name].schema
        paths = (
            f"{self._root.path}/{path}"
            for table in (name, *other_names)
            for path in self.tables[table].paths
        )
        df = self.spark.read.schema(schema).parquet(*paths)
        # Spark moves partition columns to the end on read, so restore the original column order.
        return df if df.columns == schema.names else df.select(*schema.names)

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write `df` as the table `name` and return a DataFrame backed by the written files."""
        df.write.parquet(self._location(name), partitionBy=list(partition_by) or None)
        self.tables[name] = StoredTable((self._relative(name),), df.schema)
        return self.read(name)

    def write_scattered(self, name: str, df: DataFrame, partition_by: str) -> None:
        """Write a table with many small partitions. It is not read back, to avoid listing every partition."""
        write_small_partitions(df, self._location(name), partition_by)
        self.tables[name] = StoredTable((self._relative(name),), df.schema)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to an unpartitioned table from an earlier version, creating the table if it does not exist."""
        df.write.parquet(self._location(name))
        existing_paths = self.tables[name].paths if name in self.tables else ()
        self.tables[name] = StoredTable(
            (*existing_paths, self._relative(name)), df.schema
        )

    def write_split(
        self,
        name: str,
        df: DataFrame,
        table_col: str,
        tables: Mapping[str, Sequence[str]],
    ) -> None:
        """Write several tables in one pass over `df`, routing each row to the table named in `table_col`.

        `tables` maps each table to its columns. The tables are stored as partition folders under `name`.
        """
        allow_concurrent_file_writers(df.sparkSession, len(tables))
        df.write.parquet(self._location(name), partitionBy=table_col)
        for table, columns in tables.items():
            path = f"{self._relative(name)}/{table_col}={table}"
            self._root.make(path)
            self.tables[table] = StoredTable(
                (path,), StructType([df.schema[column] for column in columns])
            )

    def append_split(self, name: str, df: DataFrame, table_col: str) -> None:
        """Append each row of `df` to the table named in `table_col`, writing all files under `name` in one pass."""
        df.write.parquet(self._location(name), partitionBy=table_col)
        schema = df.drop(table_col).schema
        for entry in self._root.entries(self._relative(name)):
            column, _, table = entry.partition("=")
            if column == table_col:
                existing_paths = (
                    self.tables[table].paths if table in self.tables else ()
                )
                self.tables[table] = StoredTable(
                    (*existing_paths, f"{self._relative(name)}/{entry}"), schema
                )

    def commit(self) -> None:
        """Publish this version to readers. Fails if another writer has already committed the same version number."""
        tables = {
            name: {"paths": t.paths, "schema": t.schema.jsonValue()}
            for name, t in sorted(self.tables.items())
        }
        manifest = {
            "outputs": self.outputs,
            "properties": self.properties,
            "tables": tables,
        }
        self._root.create(_manifest_name(self._number), json.dumps(manifest).encode())

    def _relative(self, name: str) -> str:
        return f"{self._subfolder}/{name.replace('.', '/')}"

    def _location(self, name: str) -> str:
        return f"{self._root.path}/{self._relative(name)}"


def _manifest_name(number: int) -> str:
    return f"{_COMMITS_DIR}/{number:06d}.json"


def _get_latest_version_number(root: Folder) -> int:
    matches = map(_MANIFEST_NAME.fullmatch, root.entries(_COMMITS_DIR))
    return max((int(match[1]) for match in matches if match), default=0)
