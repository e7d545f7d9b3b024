"""Command-line interface. Exit codes: 0 on success, 1 if a critical check failed, 2 on any other failure."""

from __future__ import annotations

import argparse
import csv
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from plumbline.functions.parsing import register_sql_functions
from plumbline.jobs.build import LAYERS, build_layers
from plumbline.jobs.gate import check_warehouse
from plumbline.jobs.refresh import full_refresh
from plumbline.jobs.replay import replay
from plumbline.jobs.steps import EXIT_FAILED, EXIT_GATE_CLOSED, EXIT_OK, log, step
from plumbline.operators.frames import with_columns, union_by_name
from plumbline.params import (
    DEFAULT_PARAMS,
    DEFAULT_THRESHOLDS,
    AlertThresholds,
    RunParams,
    apply_overrides,
)
from plumbline.plans import Warehouse
from plumbline.quality.runner import get_failures, results_to_dataframe
from plumbline.reports.publication import get_current_publication, publish
from plumbline.session import scale_shuffle_partitions, start_session
from plumbline.sources.csv_records import CSV_DIALECT
from plumbline.sources.exports import Delivery
from plumbline.streaming import feeds
from plumbline.streaming.feed import Feed, run_with_daily_restart

_FEEDS = {
    "costs": feeds.CostIntake,
    "hours": feeds.WeeklyHours,
    "billings": feeds.BillingUpsert,
    "match": feeds.ReceiptInvoiceMatch,
    "safety": feeds.SafetyClusters,
}


def _print_csv(df: DataFrame) -> None:
    """Print every row as CSV, fetching one partition at a time."""
    writer = csv.writer(sys.stdout, lineterminator="\n")
    writer.writerow(df.columns)
    writer.writerows(df.toLocalIterator())


def _output_result(df: DataFrame, options: argparse.Namespace) -> None:
    if options.to:
        df.write.save(
            options.to,
            options.format,
            **(CSV_DIALECT if options.format == "csv" else {}),
        )
    else:
        _print_csv(df)


def _parse_run_params(options: argparse.Namespace) -> RunParams:
    return apply_overrides(
        DEFAULT_PARAMS, {**vars(options), "as_of": str(options.as_of())}
    )


def _parse_thresholds(options: argparse.Namespace) -> AlertThresholds:
    return apply_overrides(DEFAULT_THRESHOLDS, vars(options))


def _parse_as_of(text: str) -> Callable[[], date]:
    """Parse `--as-of` into a callable that returns a fixed date, or the current date for 'today'."""
    if text == "today":
        return date.today
    as_of = date.fromisoformat(text)
    return lambda: as_of


def _refresh(spark: SparkSession, options: argparse.Namespace) -> int:
    """Build all layers, run the quality checks, and publish if the quality gate passes."""
    scale_shuffle_partitions(
        spark, Delivery(spark, options.exports).largest_export_bytes()
    )
    settings = _parse_run_params(options), _parse_thresholds(options), options.roles
    summary = full_refresh(spark, options.exports, options.out, *settings).first()
    print(*(f"{name}: {value}" for name, value in summary.asDict().items()), sep="\n")
    return summary.exit_code


def _build(spark: SparkSession, options: argparse.Namespace) -> int:
    """Build the warehouse without checking or publishing it."""
    scale_shuffle_partitions(
        spark, Delivery(spark, options.exports).largest_export_bytes()
    )
    layers = list(LAYERS)[: list(LAYERS).index(options.through) + 1]
    wh = build_layers(
        spark, options.exports, options.out, _parse_run_params(options), *layers
    )
    _print_csv(
        wh["ops.staging_audit" if "staging" in layers else "ops.load_audit"].orderBy(
            "table_name"
        )
    )
    return EXIT_OK


def _check(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run the quality checks on an existing warehouse and record the results."""
    _, results = check_warehouse(Warehouse.open(spark, options.out), options.out)
    findings = results_to_dataframe(spark, results).filter("status <> 'PASS'")
    _print_csv(
        findings.select("check_id", "status", "rows_affected", "description").orderBy(
            "check_id"
        )
    )
    return EXIT_GATE_CLOSED if get_failures(results) else EXIT_OK


def _publish(spark: SparkSession, options: argparse.Namespace) -> int:
    """Check an existing warehouse and publish its outputs if the quality gate passes."""
    exit_code = _check(spark, options)
    if exit_code == EXIT_OK:
        with step("publication"):
            publish(
                Warehouse.open(spark, options.out),
                options.out,
                _parse_thresholds(options),
                options.roles,
            )
    return exit_code


def _list_outputs(spark: SparkSession, options: argparse.Namespace) -> int:
    """List the paths of the currently published outputs."""
    publication = get_current_publication(spark, options.out)
    if publication is None:
        raise FileNotFoundError(f"nothing has been published in {options.out}")
    print(
        *(f"{name}\t{path}" for name, path in sorted(publication.locations().items())),
        sep="\n",
    )
    return EXIT_OK


def _replay(spark: SparkSession, options: argparse.Namespace) -> int:
    """Advance an existing warehouse to a later as-of date and revalidate previously future-dated rows."""
    replayed = [
        with_columns(df, export=f"'{name}'")
        for name, df in replay(spark, options.out, options.as_of()).items()
    ]
    if replayed:
        _print_csv(
            union_by_name(
                df.groupBy("export", "old_reason", "reject_reason").count()
                for df in replayed
            )
        )
    return EXIT_OK


def _sql(spark: SparkSession, options: argparse.Namespace) -> int:
    """Query an existing warehouse by table name."""
    Warehouse.open(spark, options.out).register_views()
    register_sql_functions(spark)
    _output_result(spark.sql(options.query), options)
    return EXIT_OK


def _stream(spark: SparkSession, options: argparse.Namespace) -> int:
    """Stream incoming export files and validate them against an existing warehouse."""
    scale_shuffle_partitions(
        spark, Delivery(spark, options.exports).largest_export_bytes()
    )

    def create_feed(as_of: date) -> Feed:
        wh = Warehouse.open(spark, options.out).as_of(as_of)
        return _FEEDS[options.feed](
            wh, options.exports, f"{options.out}/streams/{options.feed}"
        )

    if options.every:
        run_with_daily_restart(create_feed, options.as_of, options.every)
    else:
        _output_result(create_feed(options.as_of()).catch_up(), options)
    return EXIT_OK


def _options_for(defaults: RunParams | AlertThresholds) -> dict[str, dict]:
    return {
        f"--{name.replace('_', '-')}": {
            "default": str(value),
            "help": f"default: {value}",
        }
        for name, value in asdict(defaults).items()
    }


_PARAMS = _options_for(DEFAULT_PARAMS)
_LIMITS = _options_for(DEFAULT_THRESHOLDS)
_ARGUMENTS = {
    **_PARAMS,
    **_LIMITS,
    "--exports": {
        "required": True,
        "help": "folder of <export>.csv or <export>.parquet files or folders",
    },
    "--out": {
        "required": True,
        "help": "folder of the warehouse, its check history and its publications",
    },
    "--as-of": {
        "required": True,
        "type": _parse_as_of,
        "metavar": "YYYY-MM-DD",
        "help": "the reporting date, or 'today'",
    },
    "--roles": {"action": "store_true", "help": "also publish a folder per role"},
    "--through": {
        "choices": list(LAYERS),
        "default": "metrics",
        "help": "the last layer to build",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, say every '1 minute'; by default, stop when caught up",
    },
    "--to": {
        "help": "a new folder for the executors to write the result to; by default it is printed"
    },
    "--format": {
        "choices": ["parquet", "csv", "json"],
        "default": "parquet",
        "help": "the format for --to",
    },
    "query": {"help": "a Spark SQL query"},
    "feed": {"choices": list(_FEEDS)},
}
_COMMANDS = {
    "refresh": (_refresh, f"--exports --out --roles {' '.join(_PARAMS | _LIMITS)}"),
    "build": (_build, f"--exports --out --through {' '.join(_PARAMS)}"),
    "check": (_check, "--out"),
    "publish": (_publish, f"--out --roles {' '.join(_LIMITS)}"),
    "locate": (_list_outputs, "--out"),
    "replay": (_replay, "--out --as-of"),
    "sql": (_sql, "--out query --to --format"),
    "stream": (_stream, "feed --exports --out --as-of --every --to --format"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="plumbline", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        return options.run(SparkSession.getActiveSession() or start_session(), options)
    except Exception as error:
        log.exception("%s", error)
        return EXIT_FAILED
