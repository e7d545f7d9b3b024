"""Shared streaming logic: exactly-once ingestion and validation, query startup and restarts."""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from plumbline.functions import Sql
from plumbline.functions.dates import date_literal
from plumbline.functions.parsing import parse_date
from plumbline.operators import quarantine
from plumbline.operators.frames import Keys, select_columns, union_by_name
from plumbline.operators.quarantine import IS_ACCEPTED, LEDGER_COLUMNS, ValidationSpec
from plumbline.plans import Warehouse
from plumbline.plans.rules import DATED_EXPORTS
from plumbline.plans.staging import validate_export_rows
from plumbline.sources.exports import Delivery
from plumbline.sources.files import Folder
from plumbline.sources.layouts import text_schema
from plumbline.sources.scratch import Scratch
from plumbline.streaming.upsert import UpsertTable

FILES_PER_BATCH = 1000

# State is never evicted, so store it on disk instead of the heap. Existing session settings take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class Feed(ABC):
    """Base class for streaming jobs over files that arrive in `<landing_dir>/<export>.parquet/` or `.csv/`.

    One ingestion query per export casts each row, validates it against the static tables of `wh`, and appends it
    exactly once to the export's valid or rejected rows. That query is stateless, so adaptive query execution can
    split skewed join keys. A downstream query consumes the valid rows and maintains the job's metrics.

    Outputs and checkpoints are stored in `out_dir`, and a new `Feed` on the same folder resumes from those
    checkpoints. There is no watermark: site paperwork arrives months late and must still be counted, so the
    fixed-size state for each key is retained indefinitely. A feed restarted with a later as-of date reprocesses
    quarantined rows that are no longer future-dated.
    """

    exports: tuple[str, ...]

    def __init__(
        self,
        wh: Warehouse,
        landing_dir: str,
        out_dir: str,
        files_per_batch: int = FILES_PER_BATCH,
    ):
        self._wh = wh
        self._out = Folder(wh.spark, out_dir)
        # Raise maxFileAge, since by default Spark skips files modified over a week before the newest one.
        self._pacing = {
            "maxFilesPerTrigger": str(files_per_batch),
            "maxFileAge": "36500d",
        }
        self._screenings: dict[str, ValidationSpec] = {}
        self._schemas: dict[str, StructType] = {}
        self._intakes = {
            export: self._intake(Delivery(wh.spark, landing_dir), export)
            for export in self.exports
        }
        self._followers: dict[str, DataStreamWriter] = {}
        self._plan()

    def _plan(self) -> None:
        """Register the downstream queries that consume valid rows. No-op by default."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's results across all batches processed so far."""

    def start(self, **trigger) -> list[StreamingQuery]:
        """Start all of the job's queries, passing the keyword arguments to `DataStreamWriter.trigger`."""
        self._prepare()
        return self._start(self._intakes | self._followers, trigger)

    def catch_up(self) -> DataFrame:
        """Process all available files, stop the queries, and return the result."""
        self._prepare()
        for writers in (self._intakes, self._followers):
            queries = self._start(writers, {"availableNow": True})
            try:
                for query in queries:
                    query.awaitTermination()
            finally:
                for query in queries:
                    query.stop()
        return self.result()

    def staged(self, export: str) -> DataFrame:
        """Return the export's valid rows so far, including duplicates.

        Vendor names keep their source spelling until the next vote on canonical names.
        """
        return (
            self._outcomes(export)
            .filter("outcome = 'valid'")
            .select(*self._screenings[export].columns)
        )

    def ledger(self) -> DataFrame:
        """Return the currently quarantined rows."""
        return union_by_name(self._quarantined(export) for export in self.exports)

    def _quarantined(self, export: str) -> DataFrame:
        rejected_df = (
            self._outcomes(export)
            .filter("outcome = 'rejected'")
            .select(*LEDGER_COLUMNS)
        )
        cutoff = self._released_through(export)
        return (
            rejected_df.filter(f"NOT {_is_no_longer_future_dated(export, cutoff)}")
            if cutoff
            else rejected_df
        )

    def _prepare(self) -> None:
        conf = self._wh.spark.conf
        for name, value in STATE_SETTINGS.items():
            conf.set(name, conf.get(name, value))
        for export in DATED_EXPORTS.keys() & self.exports:
            self._release(export, self._wh.params.as_of)

    def _release(self, export: str, as_of: date) -> None:
        """Requeue rows that are no longer future-dated by atomically publishing them to a folder named for `as_of`."""
        cutoff = self._released_through(export)
        if cutoff and as_of < cutoff:
            raise ValueError(
                f"cannot go back to {as_of}: {export} is already staged up to {cutoff}"
            )
        if cutoff is None:
            self._out.make(f"released/{export}/{as_of}")
        elif as_of > cutoff:
            eligible_df = self._quarantined(export).filter(
                _is_no_longer_future_dated(export, as_of)
            )
            temp_dir = f"drafts/{uuid.uuid4().hex}"
            quarantine.raw_rows(eligible_df, self._screenings[export]).write.parquet(
                self._path(temp_dir)
            )
            self._out.reveal(temp_dir, f"released/{export}/{as_of}")

    def _released_through(self, export: str) -> date | None:
        return max(
            map(date.fromisoformat, self._out.entries(f"released/{export}")),
            default=None,
        )

    def _intake(self, export_reader: Delivery, export: str) -> DataStreamWriter:
        raw_df = export_reader.stream(export, self._pacing)
        if export in DATED_EXPORTS:
            reader = self._wh.spark.readStream.schema(text_schema(export)).options(
                **self._pacing
            )
            raw_df = raw_df.unionByName(
                reader.parquet(self._path(f"released/{export}/*"))
            )
        validated_df, spec = validate_export_rows(self._wh, export, raw_df)
        dedupe_columns = (
            [*spec.duplicates.keys, *spec.precedence] if spec.duplicates else []
        )
        output_df = select_columns(
            quarantine.with_ledger_columns(validated_df, spec, "current_timestamp()"),
            *dict.fromkeys([*spec.columns, *dedupe_columns, *LEDGER_COLUMNS]),
            outcome=f"if({IS_ACCEPTED}, 'valid', 'rejected')",
        )
        self._screenings[export], self._schemas[export] = spec, output_df.schema
        self._out.make(export)
        return (
            output_df.writeStream.format("parquet")
            .partitionBy("outcome")
            .option("path", self._path(export))
        )

    def _start(
        self, writers: Mapping[str, DataStreamWriter], trigger: Mapping[str, object]
    ) -> list[StreamingQuery]:
        return [
            writer.trigger(**trigger).start(
                checkpointLocation=self._path(f"checkpoints/{name}")
            )
            for name, writer in writers.items()
        ]

    def _path(self, name: str) -> str:
        return f"{self._out.path}/{name}"

    def _outcomes(self, export: str) -> DataFrame:
        return self._wh.spark.read.schema(self._schemas[export]).parquet(
            self._path(export)
        )

    def _valid(self, export: str) -> DataFrame:
        """Read the export's valid rows as a stream."""
        reader = self._wh.spark.readStream.schema(self._schemas[export]).options(
            **self._pacing
        )
        return reader.parquet(self._path(export)).filter("outcome = 'valid'")

    def _table(
        self, name: str, keys: Keys, schema: StructType, bucket_by: Keys = ()
    ) -> UpsertTable:
        return UpsertTable(self._wh.spark, self._path(name), keys, schema, bucket_by)

    def _follow(
        self,
        name: str,
        stream_df: DataFrame,
        handler: Callable[[DataFrame, int, Scratch], None],
    ) -> None:
        """Register `handler` to process each micro-batch's new or updated rows, with a per-batch scratch folder."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with Scratch(self._wh.spark) as scratch:
                handler(batch_df, batch_id, scratch)

        self._followers[name] = stream_df.writeStream.outputMode("update").foreachBatch(
            process_batch
        )


def run_with_daily_restart(
    feed_factory: Callable[[date], Feed], get_today: Callable[[], date], interval: str
) -> None:
    """Run a feed until any of its queries stops or fails, restarting with a new as-of date when the date changes."""
    while True:
        as_of = get_today()
        queries = feed_factory(as_of).start(processingTime=interval)
        try:
            while get_today() == as_of:
                if any(query.awaitTermination(1) for query in queries):
                    return
        finally:
            for query in queries:
                query.stop()


def _is_no_longer_future_dated(export: str, as_of: date) -> Sql:
    """Build a predicate for ledger entries rejected as future-dated whose date is on or before `as_of`."""
    date_col, reason = DATED_EXPORTS[export]
    raw_date = f"get_json_object(raw_row_json, '$.{date_col}')"
    return f"(reject_reason = '{reason}' AND {parse_date(raw_date)} <= {date_literal(as_of)})"
