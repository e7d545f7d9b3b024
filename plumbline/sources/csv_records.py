"""Strict CSV parsing: each record is either read unchanged or fails the load with an error identifying it.

By default, Spark's reader infers a file's line ending from its first line, rewrites line endings inside quotes, drops
extra fields, and reads to the end of the file on an unclosed quote. Here it splits only on line feeds outside quotes.
The schema has one more column than the export, which makes Spark put each record's raw text in the corrupt record
column for validation. Records are validated independently, so line endings may differ between and within files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from plumbline.functions.labels import case_when, is_in, quoted
from plumbline.operators.frames import select_columns

# RFC 4180 without trimming: quotes are doubled, a backslash is an ordinary character, and a quoted value may
# contain line breaks. Multiline CSV is not splittable, so a large export should arrive as a folder of many files.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
READ_OPTIONS = CSV_DIALECT | {
    "header": "false",
    "multiLine": "true",
    "lineSep": "\n",
    "columnPruning": "false",
    "columnNameOfCorruptRecord": "_record",
}
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,\n]*+)'
_MAX_PREVIEW_CHARS = 80


def record_schema(columns: Sequence[str]) -> str:
    """Return the DDL read schema: `columns` plus `_surplus` and `_record`, all as strings."""
    return ", ".join(f"{column} string" for column in (*columns, "_surplus", "_record"))


def validate_csv_records(
    records: DataFrame, export: str, columns: Sequence[str]
) -> DataFrame:
    """Validate batch or streaming records read with `READ_OPTIONS` and `record_schema`, and return the data rows.

    Blank lines and headers are skipped. A record is a header if at least half its fields are column names, and it must
    list all columns in order. The read fails on a mismatched header, an incorrect field count or an unclosed quote.
    """
    *leading_cols, last_col = columns
    # A CRLF line ending leaves a trailing carriage return on an unquoted last field.
    has_trailing_cr = rf"""endswith({last_col}, '\r') AND NOT _record RLIKE r'\r"?\z'"""
    last_value = f"if({has_trailing_cr}, nullif(left({last_col}, length({last_col}) - 1), ''), {last_col})"
    column_exprs = {**{column: column for column in leading_cols}, last_col: last_value}

    def build_error_expr(reason: str) -> str:
        preview = f"left(coalesce(_record, concat_ws(',', {', '.join(columns)}, _surplus)), {_MAX_PREVIEW_CHARS})"
        return f"raise_error(concat({quoted(f'export {export}: {reason} in ')}, _metadata.file_path, ': ', {preview}))"

    record_pattern = quoted(
        rf"^\ufeff?+{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(leading_cols)}}}\z"
    )
    name_matches = " + ".join(
        f"int({is_in(f'lower({column})', columns)} IS TRUE)" for column in columns
    )
    is_valid_header = " AND ".join(
        f"lower({expr}) <=> {quoted(column)}" for column, expr in column_exprs.items()
    )
    is_data_row = case_when(
        (r"_record IN ('', '\r')", "false"),
        (
            f"2 * ({name_matches}) >= {len(columns)}",
            f"if({is_valid_header}, false, {build_error_expr('header does not conform')})",
        ),
        (f"_record RLIKE {record_pattern}", "true"),
        otherwise=build_error_expr(
            f"a record without {len(columns)} fields, or with an unclosed quote,"
        ),
    )
    return select_columns(records.filter(is_data_row), **column_exprs)
