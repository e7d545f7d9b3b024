"""Normalize equivalent names to a canonical spelling."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from plumbline.functions import Sql
from plumbline.operators.frames import with_columns, aggregate_by
from plumbline.operators.joins import lookup, lookup_sparse


def select_canonical_spellings(
    names: DataFrame, match_key: Callable[[Sql], Sql]
) -> DataFrame:
    """Return `spelling`, `match_key`, `canonical` and `occurrences` per non-null value of the single-column `names`.

    A key's canonical spelling is its most frequent one, with ties broken by ascending sort order. Spellings are
    counted before keys are computed, so the key expression runs once per spelling rather than once per row.
    """
    counts_df = aggregate_by(
        names.toDF("spelling").filter("spelling IS NOT NULL"),
        "spelling",
        occurrences="count(*)",
    )
    # Make both branches below depend on the counts regardless of column pruning, so Spark computes them only once.
    counts_df = counts_df.filter("occurrences > 0")
    # The key is never null; making it non-nullable stops Spark from pushing a null check down to every raw row.
    keyed_df = with_columns(
        counts_df, match_key=f"coalesce({match_key('spelling')}, '')"
    )
    canonical_df = aggregate_by(
        keyed_df,
        "match_key",
        canonical="min_by(spelling, struct(-occurrences, spelling))",
    )
    return lookup(keyed_df, canonical_df, "match_key").select(
        "spelling", "match_key", "canonical", "occurrences"
    )


def apply_spellings(
    rows: DataFrame,
    column: str,
    spellings: DataFrame,
    name: str,
    salted: bool = False,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Add column `name` by mapping `column` through a (spelling, canonical) table. Unmatched values are kept as is."""
    joined_df = lookup(
        rows, spellings.toDF(column, name), column, salted=salted, key_source=key_source
    )
    return with_columns(joined_df, **{name: f"coalesce({name}, {column})"})


def apply_spellings_in_place(
    rows: DataFrame, column: str, spellings: DataFrame, name: str, key_source: DataFrame
) -> DataFrame:
    """Like `apply_spellings`, for materialized `spellings`. Most rows are already canonical and skip the shuffle."""
    variants = spellings.toDF(column, name).filter(f"{column} <> {name}")
    return with_columns(
        lookup_sparse(rows, variants, column, key_source),
        **{name: f"coalesce({name}, {column})"},
    )
