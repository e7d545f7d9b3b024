"""The data dictionary, generated from the tables themselves so that it cannot go stale."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame

from plumbline.operators.frames import create_literal_df
from plumbline.plans import Warehouse
from plumbline.plans.warehouse import DEFINITIONS
from plumbline.reports.glossary import GLOSSARY
from plumbline.sources.layouts import LAYOUTS

# Explicit descriptions for columns whose meaning cannot be inferred from the name alone.
OVERRIDES = {
    "project_id": "The job's number in the ERP; every job-level table joins on it.",
    "vendor_name": "The supplier or subcontractor: as keyed in raw tables, in its canonical spelling from the mart on.",
    "cost_code": "The kind of work that the money is for; NN-NNN once staged.",
    "status": "Where the record stands in its source system's workflow; each table has its own labels.",
    "retainage_held": "Dollars kept back from a payment until the work is accepted.",
    "recordable_flag": "Y if the incident counts toward the recordable incident rate, else N.",
}

# Fallback descriptions: the first pattern that matches the column name is used.
NAME_PATTERNS = (
    ("_key$", "key", "A key made by the warehouse for joining or matching."),
    ("_id$", "identifier", "An identifier given by the source system."),
    ("_date$", "date", "A calendar day."),
    (
        "pct|_rate$|probability",
        "ratio",
        "A share or rate; shares are fractions, so 0.25 is 25%.",
    ),
    (
        "amount|cost|value|budget|revenue|billed|paid|profit|price|retainage|payable|exposure",
        "dollars",
        "An amount in US dollars.",
    ),
    ("^is_|^has_", "flag", "Whether the named condition holds."),
    ("_count$|^count|^number|lines$|items$", "count", "A number of records."),
    ("days", "days", "A length of time in days."),
    ("qty|quantity", "quantity", "A quantity in the record's unit of measure."),
    ("name$", "name", "A name for display."),
    ("hours", "hours", "Hours worked."),
)

_EXPORT_PURPOSES = {
    "raw": "The export as it was delivered, all text.",
    "staging": "The export's accepted rows, typed and standardised.",
}


def describe_tables(wh: Warehouse, table_names: Sequence[str]) -> DataFrame:
    """Return each table's size and purpose. A derived table's purpose is the first line of its builder's docstring."""

    def build_row(name: str, row_count: int) -> tuple:
        layer, _, short_name = name.partition(".")
        purpose = (
            _EXPORT_PURPOSES[layer]
            if short_name in LAYOUTS
            else DEFINITIONS[name].build.__doc__
        )
        return (
            layer,
            short_name,
            row_count,
            len(wh[name].columns),
            purpose and purpose.splitlines()[0],
        )

    rows = (
        build_row(name, row_count)
        for name, row_count in wh.row_counts(table_names).items()
    )
    schema = "layer string, table_name string, row_count bigint, column_count int, purpose string"
    return create_literal_df(wh.spark, rows, schema)


def describe_columns(wh: Warehouse, table_names: Sequence[str]) -> DataFrame:
    """Return one row per column of each table, with its position, type, description and the table's row count."""
    row_counts = wh.row_counts(table_names)
    rows = [
        (
            layer,
            short_name,
            field.name,
            position,
            field.dataType.simpleString(),
            row_counts[name],
        )
        + (*_get_column_description(layer, field.name), field.nullable)
        for name in table_names
        for layer, short_name in [name.split(".")]
        for position, field in enumerate(wh[name].schema, start=1)
    ]
    schema = """layer string, table_name string, column_name string, position int, data_type string, row_count bigint,
        meaning_kind string, meaning string, nullable boolean"""
    return create_literal_df(wh.spark, rows, schema)


def _get_column_description(layer: str, column: str) -> tuple[str | None, str | None]:
    """Return a column's description as (kind, text). The glossary applies only to derived tables."""
    if column in OVERRIDES:
        return "override", OVERRIDES[column]
    if column in GLOSSARY and layer not in _EXPORT_PURPOSES:
        return "glossary", GLOSSARY[column]
    return next(
        (
            (kind, text)
            for pattern, kind, text in NAME_PATTERNS
            if re.search(pattern, column)
        ),
        (None, None),
    )
