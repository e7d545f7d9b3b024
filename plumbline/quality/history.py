"""History of check runs for an output directory, persisted across warehouse rebuilds."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.functions.dates import timestamp_literal
from plumbline.operators.frames import create_literal_df, aggregate_by
from plumbline.quality.runner import RESULT_SCHEMA, CheckResult, results_to_dataframe
from plumbline.sources.files import Folder

_TABLE_NAME = "check_history"
_SCHEMA = f"run_time timestamp, {RESULT_SCHEMA}, run_id string"


class CheckHistory:
    """An append-only table with one row per run and check, partitioned by run."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self._spark = spark
        self._folder = Folder(spark, out_dir)
        self._path = f"{self._folder.path}/{_TABLE_NAME}"

    def append(
        self,
        results: Iterable[CheckResult],
        run_id: str | None = None,
        run_at: datetime | None = None,
    ) -> str:
        """Append a run's results and return its ID, which must be unique. Defaults to a new ID and the current time."""
        run_id = run_id or uuid.uuid4().hex
        run_time = timestamp_literal(run_at or datetime.now(UTC))
        results_df = results_to_dataframe(self._spark, results).selectExpr(
            f"{run_time} AS run_time", "*"
        )
        # A run has about a hundred rows and produces a single file, so the write is atomic.
        results_df.write.parquet(f"{self._path}/run_id={run_id}")
        return run_id

    def all_runs(self) -> DataFrame:
        """Return all recorded results, or an empty DataFrame if there are no runs yet."""
        if not self._folder.exists(_TABLE_NAME):
            return create_literal_df(self._spark, [], _SCHEMA)
        return self._spark.read.schema(_SCHEMA).parquet(self._path)

    def latest_run(self) -> DataFrame:
        """Return the results of the run with the latest `run_time`, regardless of append order."""
        runs = self.all_runs()
        latest_run_id = aggregate_by(
            runs, newest="max_by(run_id, struct(run_time, run_id))"
        ).scalar()
        return runs.filter(F.col("run_id") == latest_run_id)

    def latest_with_run_counts(self) -> DataFrame:
        """Return each check's status and violation count in the latest run, plus its total run count (`runs_kept`)."""
        run_counts = aggregate_by(
            self.all_runs(), "check_id", runs_kept="count(DISTINCT run_id)"
        )
        return (
            self.latest_run()
            .select("check_id", "run_id", "status", "rows_affected")
            .join(run_counts, "check_id")
        )


def summarise_run(results: DataFrame) -> DataFrame:
    """Count a run's checks and violations by family and status. `gate_open` is true on all rows if no check failed."""
    summary = aggregate_by(
        results.selectExpr("left(check_id, 3) AS family", "status", "rows_affected"),
        ["family", "status"],
        checks="count(*)",
        rows_affected="sum(rows_affected)",
    )
    return summary.withColumn(
        "gate_open",
        aggregate_by(results, is_open="count_if(status = 'FAIL') = 0").scalar(),
    )
