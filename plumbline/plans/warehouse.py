"""The warehouse as a set of named DataFrames, each defined once in terms of the others."""

from __future__ import annotations

import copy
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, SparkSession

from plumbline.functions import Sql
from plumbline.functions.dates import timestamp_literal
from plumbline.operators.frames import select_columns, union_by_name
from plumbline.params import DEFAULT_PARAMS, RunParams
from plumbline.session import parallel_map, resolve_output_folder, apply_build_settings
from plumbline.sources.exports import Delivery
from plumbline.sources.layouts import CORE_EXPORTS, LAYOUTS
from plumbline.sources.versions import Version

Builder = Callable[["Warehouse"], DataFrame]


@dataclass(frozen=True)
class Definition:
    """How a table is derived, the optional tables it cannot do without, and how it is laid out when stored."""

    build: Builder
    needs: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()


DEFINITIONS: dict[str, Definition] = {}
USER_TABLES = ("raw.*", "staging.*", "mart.*", "metrics.*", "ops.*")


def table(
    layer: str, *needs: str, partition_by: tuple[str, ...] = ()
) -> Callable[[Builder], Builder]:
    """Declare a function as the definition of the table `<layer>.<function name>`."""

    def declare(build: Builder) -> Builder:
        DEFINITIONS[f"{layer}.{build.__name__}"] = Definition(
            build, needs, partition_by
        )
        return build

    return declare


@dataclass
class Warehouse:
    """Gives any table by layer and name, such as `warehouse["metrics.project_margin"]`.

    Users' tables are in the layers raw, staging, mart, metrics and ops; rejects and keys are steps on the way.

    A table is a lazy plan back to the exports, unless its name matches one of the `stored` patterns. Then it is
    written into `version` on first use, and everything derived from it reads those files.
    """

    spark: SparkSession
    params: RunParams = DEFAULT_PARAMS
    delivery: Delivery | None = None
    given: Mapping[str, DataFrame] = field(default_factory=dict)
    version: Version | None = None
    stored: tuple[str, ...] = ()
    amends: Version | None = None
    started_at: datetime = field(default_factory=lambda: datetime.now(UTC))
    _frames: dict[str, Future[DataFrame]] = field(
        default_factory=dict, init=False, repr=False
    )
    _counts: dict[str, int] = field(default_factory=dict, init=False, repr=False)
    _inputs: dict[str, set[str]] = field(default_factory=dict, init=False, repr=False)
    _read: set[str] = field(default_factory=set, init=False, repr=False)

    @classmethod
    def over(
        cls, spark: SparkSession, exports_dir: str, params: RunParams = DEFAULT_PARAMS
    ) -> Warehouse:
        """A warehouse that derives its tables from a folder of exports."""
        return cls(spark, params, Delivery(spark, exports_dir))

    @staticmethod
    def exists(spark: SparkSession, out_dir: str) -> bool:
        """Whether a warehouse has been committed to `out_dir`."""
        return Version.latest(spark, f"{out_dir}/warehouse") is not None

    @classmethod
    def open(cls, spark: SparkSession, out_dir: str) -> Warehouse:
        """The last warehouse committed to `out_dir`, with the parameters it was built for."""
        version = Version.latest(spark, f"{out_dir}/warehouse")
        if version is None:
            raise FileNotFoundError(f"no warehouse has been built in {out_dir}")
        return cls(
            spark, RunParams.from_text(version.properties["params"]), version=version
        )

    def storing(self, *patterns: str, out_dir: str | None = None) -> Warehouse:
        """A copy that writes the matching tables into a new version of `out_dir`, or else of a working folder."""
        apply_build_settings(self.spark)
        version = Version.begin(
            self.spark, f"{resolve_output_folder(self.spark, out_dir)}/warehouse"
        )
        return replace(
            self,
            given={**self.written(), **self.given},
            version=version,
            stored=patterns,
            amends=None,
        )

    def amending(self, *patterns: str, out_dir: str | None = None) -> Warehouse:
        """Like `storing`, but the other tables of `out_dir` stay, unless they were made from one that is replaced.

        If there are any, their parameters are taken over, so that all tables of a warehouse speak of the same day.
        """
        earlier = (
            Version.latest(self.spark, f"{out_dir}/warehouse") if out_dir else None
        )
        params = (
            RunParams.from_text(earlier.properties["params"])
            if earlier
            else self.params
        )
        return replace(
            self.storing(*patterns, out_dir=out_dir), params=params, amends=earlier
        )

    def with_tables(self, tables: Mapping[str, DataFrame]) -> Warehouse:
        """A copy in which the named tables are the given DataFrames."""
        return replace(self, given={**self.given, **tables})

    def as_of(self, day: date) -> Warehouse:
        """A copy that derives tables as of another day. Tables already written stay as they are."""
        return replace(self, params=replace(self.params, as_of=day))

    @property
    def today(self) -> Sql:
        """The as-of date as a SQL literal."""
        return self.params.today

    @property
    def now(self) -> Sql:
        """The time at which this run began, as a SQL literal, so that retried tasks write the same value."""
        return timestamp_literal(self.started_at)

    @property
    def exports(self) -> list[str]:
        """The exports that the warehouse rests on."""
        return [export for export in LAYOUTS if f"raw.{export}" in self]

    def __contains__(self, name: str) -> bool:
        """Whether the table exists or can be derived; those that rest on an undelivered optional export cannot."""
        if name in self.given or self._is_written(name):
            return True
        layer, _, export = name.partition(".")
        if layer == "raw":
            return self.delivery is not None and (
                export in CORE_EXPORTS or bool(self.delivery.format_of(export))
            )
        return name in DEFINITIONS and all(
            need in self for need in DEFINITIONS[name].needs
        )

    def __getitem__(self, name: str) -> DataFrame:
        """The table. The first caller derives it; all others wait and share the outcome, be it a failure."""
        mine = Future()
        outcome = self._frames.setdefault(name, mine)
        if outcome is mine:
            # The definition gets a view of its own, which notes every table that it reads.
            view = copy.copy(self)
            view._read = self._inputs[name] = set()
            try:
                mine.set_result(view._resolve(name))
            except BaseException as error:
                mine.set_exception(error)
        frame = outcome.result()
        self._read.update({name}, self._inputs[name])
        return frame

    def names(self, *patterns: str) -> list[str]:
        """The available tables whose names match any of the shell-style patterns."""
        known = [*(f"raw.{export}" for export in LAYOUTS), *DEFINITIONS]
        return [name for name in known if _matches_any(name, patterns) and name in self]

    def layer(self, layer: str) -> dict[str, DataFrame]:
        """The available tables of one layer, by their names within it."""
        return {
            name.partition(".")[2]: frame
            for name, frame in self.fetch(self.names(f"{layer}.*")).items()
        }

    def fetch(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Several tables at once; those that have to be written are written concurrently."""
        names = list(names)
        parallel_map(
            self.spark,
            self.__getitem__,
            [name for name in names if name not in self._frames],
        )
        return {name: self[name] for name in names}

    def written(self) -> dict[str, DataFrame]:
        """The tables that have been written so far."""
        return self.fetch(self.version.tables) if self.version else {}

    def row_count(self, name: str) -> int:
        """A table's rows."""
        return self.row_counts([name])[name]

    def row_counts(self, names: Iterable[str]) -> dict[str, int]:
        """The rows of several tables, by one query. Each is counted once, and a written one from its footers alone."""
        frames = self.fetch(names)
        if uncounted := [name for name in frames if name not in self._counts]:
            numbered = union_by_name(
                select_columns(frames[name], number=str(number))
                for number, name in enumerate(uncounted)
            )
            counted = dict(numbered.groupBy("number").count().collect())
            self._counts.update(
                (name, counted.get(number, 0)) for number, name in enumerate(uncounted)
            )
        return {name: self._counts[name] for name in frames}

    def stores(self, name: str) -> bool:
        """Whether the table is written when it is first used."""
        return name not in self.given and _matches_any(name, self.stored)

    def is_lazy(self, name: str) -> bool:
        """Whether the table is a plan that is computed anew by each query that reads it."""
        return not (name in self.given or self.stores(name) or self._is_written(name))

    def commit(self) -> None:
        """Make the tables written so far the current warehouse of their output folder."""
        written = set(self.version.tables)
        made_from = {
            name: sorted(self._inputs.get(name, set()) & written) for name in written
        }
        made_from |= self.version.properties.get("made_from", {})
        for name, stored in self.amends.tables.items() if self.amends else ():
            inputs = self.amends.properties.get("made_from", {}).get(name, [])
            if written.isdisjoint([name, *inputs]):
                self.version.tables[name], made_from[name] = stored, inputs
        self.version.properties |= {
            "params": self.params.to_text(),
            "made_from": made_from,
        }
        self.version.commit()

    def register_views(self) -> list[str]:
        """Make every table readable from SQL by its own name; raw and staged ones get their layer as a prefix."""
        views = []
        for name, frame in self.fetch(self.names(*USER_TABLES)).items():
            layer, _, short = name.partition(".")
            views.append(f"{layer}_{short}" if layer in ("raw", "staging") else short)
            frame.createOrReplaceTempView(views[-1])
        return views

    def _is_written(self, name: str) -> bool:
        return self.version is not None and name in self.version.tables

    def _resolve(self, name: str) -> DataFrame:
        if name in self.given:
            return self.given[name]
        if self._is_written(name):
            return self.version.read(name)
        if name not in self:
            raise KeyError(
                f"{name} is not a table of this warehouse, or rests on an export that was not delivered"
            )
        layer, _, export = name.partition(".")
        definition = (
            Definition(lambda _: self.delivery.read(export))
            if layer == "raw"
            else DEFINITIONS[name]
        )
        frame = definition.build(self)
        if self.stores(name) and not self._is_written(name):
            return self.version.write(name, frame, definition.partition_by)
        return frame


def _matches_any(name: str, patterns: Iterable[str]) -> bool:
    return any(fnmatchcase(name, pattern) for pattern in patterns)
