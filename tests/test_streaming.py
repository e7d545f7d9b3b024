"""Streams end where the batch SQL does, whatever the order of arrival and however they are interrupted."""

from __future__ import annotations

import os
import time
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from plumbline import Warehouse
from plumbline.cli import main
from plumbline.crosscheck import build_query
from plumbline.operators.frames import create_literal_df
from plumbline.session import get_shared_folder
from plumbline.sources.files import Folder
from plumbline.sources.layouts import LAYOUTS
from plumbline.sources.versions import Version
from plumbline.streaming import feeds
from plumbline.streaming.feed import run_with_daily_restart
from plumbline.streaming.upsert import UpsertTable
from tests.support import story
from tests.support.compare import assert_tables_equal, collect_by_key, run_sql
from tests.support.deliveries import read_delivery, write_rows

BATCH_SQL = {
    feeds.CostIntake: "cost_outcomes",
    feeds.WeeklyHours: "weekly_hours",
    feeds.BillingUpsert: "billing_copies",
    feeds.ReceiptInvoiceMatch: "line_match_states",
    feeds.SafetyClusters: "incident_clusters",
}


@pytest.mark.parametrize("job", BATCH_SQL, ids=lambda job: job.__name__)
def test_shuffled_files_and_a_restart_give_the_batch_result(
    spark, messy_dir, tmp_path, job
):
    exports = read_delivery(messy_dir)
    wh = Warehouse.over(spark, messy_dir)
    for files in ([0, 1], [2]):
        for export in job.exports:
            for number in files:
                write_rows(
                    tmp_path / f"in/{export}.parquet/{number}.parquet",
                    export,
                    exports[export][number::3],
                )
        feed = job(wh, str(tmp_path / "in"), str(tmp_path / "out"), files_per_batch=1)
        result = feed.catch_up()

    assert not result.isEmpty()
    assert_tables_equal(result, run_sql(build_query(BATCH_SQL[job]), messy_dir))
    invalid = (
        f"source_table in {list(job.exports)} and reject_reason not like 'duplicate%'"
    )
    assert_tables_equal(
        feed.ledger().drop("rejected_at"),
        run_sql(f"{build_query('reject_ledger')} where {invalid}", messy_dir),
    )


@pytest.mark.parametrize("commits_before_the_stop", [0, 1, 2])
def test_a_better_copy_moves_to_another_line_despite_a_crash(
    built, tmp_path, monkeypatch, commits_before_the_stop
):
    def match():
        return feeds.ReceiptInvoiceMatch(
            built, str(tmp_path / "in"), str(tmp_path / "out")
        ).catch_up()

    def arrive(name, export, *rows):
        write_rows(
            tmp_path / "in" / f"{export}.parquet" / f"{name}.parquet",
            export,
            list(rows),
        )

    invoice = story.clean_rows("ap_invoices")[0]
    arrive("first", "po_receipts", story.clean_rows("po_receipts")[0])
    arrive(
        "first",
        "ap_invoices",
        {
            **invoice,
            "invoice_id": "I9",
            "po_line_id": "L21",
            "vendor_name": "SLATE SUPPLY",
        },
    )
    assert collect_by_key(match(), "po_line_id", "match_state") == {
        "L20": "Awaiting invoice",
        "L21": "Awaiting receipt",
    }

    commit, committed = Version.commit, []

    def commit_until_the_stop(version):
        if len(committed) < commits_before_the_stop:
            committed.append(commit(version))
        if len(committed) == commits_before_the_stop:
            raise OSError("made-up power cut")

    arrive("second", "ap_invoices", invoice)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Version, "commit", commit_until_the_stop)
        match()
    lines = collect_by_key(
        match(), "po_line_id", "invoice_count", "invoiced_amount", "match_state"
    )
    assert lines == {"L20": (1, 1050, "Matched")}


def test_a_running_feed_takes_up_csv_files_however_old(built, tmp_path):
    arrivals = tmp_path / "in" / "timecards.csv"
    arrivals.mkdir(parents=True)
    feed = feeds.WeeklyHours(built, str(tmp_path / "in"), str(tmp_path / "out"))
    queries = feed.start(processingTime="100 milliseconds")
    try:
        for number, (employee, expected) in enumerate(
            [("E4", (8, 1, 1)), ("E4", (16, 2, 1)), ("E5", (24, 3, 2))]
        ):
            draft = tmp_path / f"{number}.csv"
            draft.write_text(
                f"{','.join(LAYOUTS['timecards'])}\nT{number},{employee},J1,2026-03-07,8,0\n"
            )
            os.utime(draft, (0, time.time() - number * 90 * 86400))
            os.link(draft, arrivals / draft.name)
            for query in queries * 2:
                query.processAllAvailable()
            assert collect_by_key(
                feed.result(), "project_id", "hours", "cards", "worker_count"
            ) == {"J1": expected}
    finally:
        for query in queries:
            query.stop()


def test_upserts_survive_compaction_and_repeated_batches(spark, tmp_path):
    def changes(*rows):
        return create_literal_df(spark, rows, "k string, v int")

    table = UpsertTable(spark, str(tmp_path), "k", changes().schema, max_parts=2)
    assert table.read().collect() == []
    for batch_id, key in enumerate(["a", None, "b", None, "a"]):
        table.merge(changes((key, batch_id)), batch_id)
    reopened = UpsertTable(spark, str(tmp_path), "k", changes().schema, max_parts=2)
    reopened.merge(changes(("a", 99)), 4)
    assert collect_by_key(reopened.read(), "k", "v") == {"a": 4, None: 3, "b": 2}
    assert all(
        len(bucket.paths) <= 2
        for bucket in Version.latest(spark, str(tmp_path)).tables.values()
    )


def test_a_batch_reads_and_folds_only_the_buckets_that_it_touches(spark, tmp_path):
    everything = spark.range(200).selectExpr("id AS k", "0 AS v")
    table = UpsertTable(spark, str(tmp_path), "k", everything.schema, max_parts=2)
    table.merge(everything, 0)
    before = Version.latest(spark, str(tmp_path)).tables
    for batch_id in (1, 2):
        table.merge(spark.range(1).selectExpr("id AS k", f"{batch_id} AS v"), batch_id)

    after = Version.latest(spark, str(tmp_path)).tables
    [folded] = [bucket for name, bucket in after.items() if bucket != before[name]]
    assert len(before) == 8 and len(folded.paths) == 1
    held = table.rows_for(spark.range(1).toDF("k"))
    assert held.collect() == [(0, 2)] and all(
        folded.paths[0] in file for file in held.inputFiles()
    )
    assert collect_by_key(table.read(), "k", "v") == {
        0: 2,
        **dict.fromkeys(range(1, 200), 0),
    }


def test_state_is_small_and_off_the_heap_and_batches_leave_nothing_behind(
    spark, messy_dir, tmp_path
):
    def state_of(feed):
        queries = feed.start(processingTime="100 milliseconds")
        try:
            for query in queries:
                query.processAllAvailable()
            return [
                operator
                for query in queries
                for operator in query.lastProgress.stateOperators
            ]
        finally:
            for query in queries:
                query.stop()

    wh = Warehouse.over(spark, messy_dir)
    shared = Folder(spark, get_shared_folder(spark))
    left_before = set(shared.entries(""))
    [safety] = state_of(feeds.SafetyClusters(wh, messy_dir, str(tmp_path / "safety")))
    assert (
        safety.numRowsTotal
        == wh["metrics.safety_detail"]
        .select("project_id", "incident_date")
        .distinct()
        .count()
    )
    assert any(metric.startswith("rocksdb") for metric in safety.customMetrics)
    assert state_of(feeds.WeeklyHours(wh, messy_dir, str(tmp_path / "hours"))) == []
    assert set(shared.entries("")) == left_before


@pytest.mark.parametrize(
    "job", [feeds.CostIntake, feeds.ReceiptInvoiceMatch], ids=lambda job: job.__name__
)
def test_future_rows_come_back_once_when_their_day_has_come(
    spark, messy_dir, tmp_path, job
):
    def feed_as_of(month):
        return job(
            Warehouse.over(spark, messy_dir).as_of(date(2026, month, 30)),
            messy_dir,
            str(tmp_path),
        )

    for month in (6, 9, 9):
        feed = feed_as_of(month)
        result = feed.catch_up()
    assert_tables_equal(result, run_sql(build_query(BATCH_SQL[job]), messy_dir))
    invalid = (
        f"source_table in {list(job.exports)} and reject_reason not like 'duplicate%'"
    )
    assert_tables_equal(
        feed.ledger().drop("rejected_at"),
        run_sql(f"{build_query('reject_ledger')} where {invalid}", messy_dir),
    )
    with pytest.raises(ValueError, match="cannot go back"):
        feed_as_of(6).catch_up()


def test_a_running_feed_moves_on_with_the_calendar(built, story_dir, tmp_path):
    days = [date(2026, 9, 30), date(2026, 12, 31)]
    started = []

    def feed_as_of(day):
        started.append(feeds.CostIntake(built.as_of(day), story_dir, str(tmp_path)))
        return started[-1]

    def today():
        """A made-up clock that strikes when the running feed has caught up, and stops the feed on the last day."""
        for query in built.spark.streams.active:
            query.processAllAvailable()
            if len(started) == len(days):
                query.stop()
        return days[min(len(started), 1)]

    run_with_daily_restart(feed_as_of, today, "100 milliseconds")
    assert (
        len(started) == 2
        and started[-1].staged("actual_costs").filter("amount = 700").count() == 1
    )


def test_a_stream_runs_from_the_command_line(refreshed, story_dir, capsys):
    assert (
        main(
            [
                "stream",
                "safety",
                "--exports",
                story_dir,
                "--out",
                refreshed[0],
                "--as-of",
                "2026-09-30",
            ]
        )
        == 0
    )
    assert "J1,2026-03-01,2026-05-29,5,1" in capsys.readouterr().out.splitlines()
