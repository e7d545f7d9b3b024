"""Parse raw export strings into typed values. Parsers return null for invalid input instead of failing."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import SparkSession

from plumbline.functions import Sql
from plumbline.functions.labels import case_when, quoted

Parser = Callable[[Sql], Sql]

# Legal entity suffixes to ignore when matching vendor names.
LEGAL_SUFFIXES = ("inc", "llc", "co", "company", "corp")

# Spark's casts also accept tabs, time-of-day suffixes and non-ASCII digits, so validate the format first.
_YEAR = r"(?!0000)\d{4}"
_YEAR_FIRST = rf"^ *{_YEAR}-\d\d?-\d\d? *\z"
_MONTH_FIRST = rf"^ *(\d\d?)/(\d\d?)/({_YEAR}) *\z"
_MANTISSA = r"(?:\d+(?:\.\d*)?|\.\d+)"
_NUMERAL = rf"^ *[+-]?{_MANTISSA}(?:[eE][+-]?0*\d{{1,4}})? *\z"
# Numbers that are zero or underflow to zero, with an exponent that a decimal cast would reject or take minutes to expand.
_ZERO_OR_UNDERFLOW = (
    rf"^ *[+-]?(?:(?:0+(?:\.0*)?|\.0+)[eE][+-]?\d+|{_MANTISSA}[eE]-0*[1-9]\d{{4,}}) *\z"
)
_FIVE_DIGITS = r"^\D*(\d)\D*(\d)\D*(\d)\D*(\d)\D*(\d)\D*\z"

COST_CODE_PATTERN = r"\d{2}-\d{3}"
ISO_DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"


def matches_pattern(value: Sql, pattern: str) -> Sql:
    """Check whether the entire value matches the regular expression."""
    return rf"({value} RLIKE r'^(?:{pattern})\z')"


def parse_text(value: Sql) -> Sql:
    """Trim leading and trailing spaces and convert blank strings to null."""
    return f"nullif(trim({value}), '')"


def parse_date(value: Sql) -> Sql:
    """Parse a valid calendar date in Y-M-D or M/D/Y format with a four-digit year."""
    reordered = f"regexp_replace({value}, r'{_MONTH_FIRST}', '$3-$1-$2')"
    year_first = case_when(
        (f"{value} RLIKE r'{_YEAR_FIRST}'", value),
        (f"{value} RLIKE r'{_MONTH_FIRST}'", reordered),
    )
    return f"try_cast({year_first} AS date)"


def decimal_parser(precision: int, scale: int) -> Parser:
    """Build a decimal parser that rounds half away from zero to `scale` places and returns null on overflow."""
    decimal_type = f"decimal({precision},{scale})"

    def parse(value: Sql) -> Sql:
        return (
            f"coalesce(if({value} RLIKE r'{_NUMERAL}', try_cast({value} AS {decimal_type}), NULL), "
            f"if({value} RLIKE r'{_ZERO_OR_UNDERFLOW}', cast(0 AS {decimal_type}), NULL))"
        )

    return parse


def parse_int(value: Sql) -> Sql:
    """Parse a numeric string and round it to a 32-bit integer, e.g. '3.5' becomes 4."""
    return f"try_cast({decimal_parser(10, 0)(value)} AS int)"


def parse_double(value: Sql) -> Sql:
    """Parse a numeric string as a double, without rounding."""
    return f"if({value} RLIKE r'{_NUMERAL}', try_cast({value} AS double), NULL)"


def parse_money(value: Sql) -> Sql:
    """Parse an amount as decimal(18,2) after stripping dollar signs and thousands separators."""
    return decimal_parser(18, 2)(f"replace(replace({value}, '$'), ',')")


def parse_cost_code(value: Sql) -> Sql:
    """Normalize any string containing exactly five ASCII digits to the NN-NNN format."""
    return case_when(
        (matches_pattern(value, COST_CODE_PATTERN), value),
        (
            f"{value} RLIKE r'{_FIVE_DIGITS}'",
            f"regexp_replace({value}, r'{_FIVE_DIGITS}', '$1$2-$3$4$5')",
        ),
    )


def parse_yes(value: Sql) -> Sql:
    """Parse a Y/N flag: true for 'Y' (case-sensitive), null if blank, otherwise false."""
    return f"({parse_text(value)} = 'Y')"


def parse_one(value: Sql) -> Sql:
    """Parse an integer flag: true for 1, false for other integers, null if invalid."""
    return f"({parse_int(value)} = 1)"


def upper_case(value: Sql) -> Sql:
    """Trim the text and convert it to upper case."""
    return f"upper({parse_text(value)})"


def sentence_case(value: Sql) -> Sql:
    """Trim the text and convert it to sentence case, e.g. 'ON HOLD' becomes 'On hold'."""
    return f"nullif(concat(upper(left(trim({value}), 1)), lower(substr(trim({value}), 2))), '')"


def label_parser(labels: Mapping[str, str]) -> Parser:
    """Build a parser that maps lowercased free text to a label by prefix, returning null if no prefix matches."""

    def parse(value: Sql) -> Sql:
        normalized = f"lower(trim({value}))"
        return case_when(
            *(
                (f"startswith({normalized}, {quoted(prefix)})", quoted(label))
                for prefix, label in labels.items()
            )
        )

    return parse


def vendor_match_key(value: Sql) -> Sql:
    """Normalize a vendor name by lowercasing it and removing punctuation and any legal suffix. The key may be empty."""
    words = f"trim(regexp_replace(lower(replace({value}, '&', ' and ')), '[^a-z0-9]+', ' '))"
    return rf"regexp_replace({words}, r' (?:{'|'.join(LEGAL_SUFFIXES)})\z', '')"


def register_sql_functions(spark: SparkSession) -> None:
    """Register the date, money, cost code and vendor key parsers as temporary SQL functions under their Python names."""
    for parser, return_type in (
        (parse_date, "date"),
        (parse_money, "decimal(18,2)"),
        (parse_cost_code, "string"),
        (vendor_match_key, "string"),
    ):
        signature = f"{parser.__name__}(value string) RETURNS {return_type}"
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {parser('value')}"
        )
