"""Atomic publishing of report outputs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from plumbline.params import DEFAULT_THRESHOLDS, AlertThresholds
from plumbline.plans import Warehouse
from plumbline.plans.warehouse import USER_TABLES
from plumbline.quality.history import CheckHistory
from plumbline.reports.access import DETAIL_TABLES, FIGURE_TABLES, write_role_folders
from plumbline.reports.dashboard import write_dashboard
from plumbline.reports.dictionary import describe_columns, describe_tables
from plumbline.reports.weekly import write_alerts, write_document
from plumbline.session import resolve_output_folder, run_concurrently
from plumbline.sources.versions import Version


@contextmanager
def publishing(
    spark: SparkSession, out_dir: str | None, whole: bool = False
) -> Iterator[Version]:
    """Yield a new publication version under `out_dir` and commit it only if the block succeeds.

    Outputs that are not rewritten carry over from the previous version, unless `whole` is True.
    """
    start_version = Version.begin if whole else Version.resume
    publication = start_version(
        spark, f"{resolve_output_folder(spark, out_dir)}/published"
    )
    yield publication
    publication.commit()


def get_current_publication(spark: SparkSession, out_dir: str) -> Version | None:
    """Return the latest committed publication in `out_dir`, or None if nothing has been published."""
    return Version.latest(spark, f"{out_dir}/published")


def write_dictionary(wh: Warehouse, publication: Version, *patterns: str) -> DataFrame:
    """Write the table and column dictionaries for the matching tables, and return the column dictionary."""
    table_names = wh.names(*patterns)
    publication.write("dictionary.tables", describe_tables(wh, table_names))
    return publication.write("dictionary.columns", describe_columns(wh, table_names))


def publish(
    wh: Warehouse,
    out_dir: str,
    thresholds: AlertThresholds = DEFAULT_THRESHOLDS,
    roles: bool = False,
) -> Version:
    """Publish the dashboard extracts, weekly report, data dictionary and, optionally, the role folders.

    No outputs carry over from earlier publications, so stale data is never listed under the new as-of date.
    """
    check_results = CheckHistory(wh.spark, out_dir).latest_run()
    with publishing(wh.spark, out_dir, whole=True) as publication:

        def write_weekly_report() -> None:
            write_alerts(wh, publication, thresholds)
            write_document(wh, publication, thresholds, check_results)

        write_tasks = [
            write_weekly_report,
            lambda: write_dashboard(wh, publication, check_results),
            lambda: write_dictionary(wh, publication, *USER_TABLES),
        ]
        if roles:
            write_tasks.append(
                lambda: write_role_folders(
                    wh, publication, wh.names(*DETAIL_TABLES, *FIGURE_TABLES)
                )
            )
        run_concurrently(wh.spark, *write_tasks)
        publication.properties["as_of"] = wh.params.as_of.isoformat()
    return publication
