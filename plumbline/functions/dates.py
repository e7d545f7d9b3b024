"""Date literals and date arithmetic."""

from __future__ import annotations

from datetime import date, datetime

from plumbline.functions import Sql
from plumbline.functions.labels import case_label

# Inclusive upper bound in days past due for each aging bucket. Older or undated items go in the oldest bucket.
AGING_BUCKETS = ((0, "1 Current"), (30, "2 1-30"), (60, "3 31-60"), (90, "4 61-90"))
OLDEST_AGING_BUCKET = "5 90+"


def date_literal(day: date) -> Sql:
    """Format `day` as a SQL date literal."""
    return f"DATE'{day.isoformat()}'"


def timestamp_literal(timestamp: datetime) -> Sql:
    """Format `timestamp` as a SQL literal, including its UTC offset if it is timezone-aware."""
    return f"TIMESTAMP'{timestamp.isoformat()}'"


def date_key(day: Sql) -> Sql:
    """Return the date as a yyyymmdd integer key. Fact tables compute it to avoid joining the date dimension."""
    return f"(year({day}) * 10000 + month({day}) * 100 + day({day}))"


def days_between(start: Sql, end: Sql) -> Sql:
    """Return the number of days from `start` to `end`; negative if `end` is earlier."""
    return f"bigint(datediff({end}, {start}))"


def months_between(start: Sql, end: Sql) -> Sql:
    """Count the month boundaries crossed from `start` to `end`, e.g. 1 for January 31 to February 1."""
    return f"bigint((year({end}) - year({start})) * 12 + month({end}) - month({start}))"


def month_ends_passed(start: Sql, as_of: Sql) -> Sql:
    """Count the month ends from `start` through `as_of`, inclusive; zero or negative if there are none."""
    return months_between(start, f"date_add({as_of}, 1)")


def week_ending(day: Sql) -> Sql:
    """Return the Saturday on or after `day`."""
    return f"next_day(date_sub({day}, 1), 'Saturday')"


def aging_bucket(days_past_due: Sql) -> Sql:
    """Return an open item's aging bucket. Items without a due date go in the oldest bucket so they get reviewed."""
    branches = (
        (f"{days_past_due} <= {max_days}", label) for max_days, label in AGING_BUCKETS
    )
    return case_label(*branches, otherwise=OLDEST_AGING_BUCKET)
