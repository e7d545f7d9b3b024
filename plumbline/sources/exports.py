"""Read a delivery: a folder containing one `<export>.parquet` or `<export>.csv` file or subfolder per export."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from plumbline.sources import csv_records
from plumbline.sources.files import Folder
from plumbline.sources.layouts import CORE_EXPORTS, LAYOUTS, text_schema

FORMATS = ("parquet", "csv")


class MissingExportError(FileNotFoundError):
    """Raised when a required export is missing from a delivery."""


class Delivery:
    """Reads the exports in a folder using their fixed, all-string schemas."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._formats: dict[str, str | None] = {}

    def format_of(self, export: str) -> str | None:
        """Return the export's file format, or None if the export is missing."""
        if export not in self._formats:
            available_formats = (
                fmt for fmt in FORMATS if self._folder.exists(f"{export}.{fmt}")
            )
            self._formats[export] = next(available_formats, None)
        return self._formats[export]

    def require(self, *exports: str) -> None:
        """Raise `MissingExportError` listing any of `exports` that are missing. Defaults to the core exports."""
        missing = [
            export
            for export in exports or CORE_EXPORTS
            if self.format_of(export) is None
        ]
        if missing:
            raise MissingExportError(
                f"missing from {self._folder.path}: {', '.join(missing)}"
            )

    def largest_export_bytes(self) -> int:
        """Return the on-disk size in bytes of the largest available core export."""
        available = (export for export in CORE_EXPORTS if self.format_of(export))
        return max(
            (
                self._folder.size(f"{export}.{self.format_of(export)}")
                for export in available
            ),
            default=0,
        )

    def read(self, export: str) -> DataFrame:
        """Read the export as a batch DataFrame."""
        return self._load(self._spark.read, export, self._path(export))

    def stream(self, export: str, rate_limits: Mapping[str, str]) -> DataFrame:
        """Read the export as a stream of its existing files and any new files added to its folder."""
        path = self._path(export)
        # The streaming file source requires a directory or a glob. Using a glob also supports single-file exports.
        return self._load(
            self._spark.readStream.options(**rate_limits),
            export,
            f"{path[:-1]}[{path[-1]}]",
        )

    def _path(self, export: str) -> str:
        self.require(export)
        return f"{self._folder.path}/{export}.{self.format_of(export)}"

    def _load(
        self, reader: DataFrameReader | DataStreamReader, export: str, path: str
    ) -> DataFrame:
        if self.format_of(export) == "parquet":
            return reader.load(path, "parquet", text_schema(export))
        columns = list(LAYOUTS[export])
        records = reader.load(
            path, "csv", csv_records.record_schema(columns), **csv_records.READ_OPTIONS
        )
        return csv_records.validate_csv_records(records, export, columns)
