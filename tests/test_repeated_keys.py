"""Test that large exports are deduplicated without shuffling rows with unique keys. All test data is synthetic."""

from __future__ import annotations

from collections import Counter

import pytest

from plumbline.operators import joins, quarantine
from plumbline.operators.frames import select_columns
from plumbline.operators.quarantine import DeduplicationRule, RejectRule, ValidationSpec
from tests.support.settings import configured

ROWS = 3000
SCREENING = ValidationSpec(
    "parts",
    ("id", "code", "amount"),
    {"id": "int(raw_id)", "code": "trim(raw_code)", "amount": "int(raw_amount)"},
    (RejectRule("negative", "amount < 0"),),
    DeduplicationRule("copy", ("code",)),
)
# The first twelve rows form consecutive groups of three that share a code. The last group's code is null.
EXPECTED_REASONS = {
    0: "negative",
    2: "copy",
    4: "copy",
    5: "copy",
    6: "negative",
    7: "negative",
    8: "negative",
}
EXPECTED_REASONS |= {10: "copy", 11: "copy"}


@pytest.mark.parametrize(("most_keys", "contested"), [(4, 12), (3, ROWS)])
def test_deduplication_skips_unique_keys_unless_duplicate_keys_exceed_limit(
    spark, monkeypatch, most_keys, contested
):
    monkeypatch.setattr(joins, "MAX_REPEATED_KEYS", most_keys)
    input_counts = []
    keep_first = quarantine.keep_first
    mark_repeats = quarantine.mark_repeats

    def record_input_count(dedupe_fn):
        return lambda df, *args: input_counts.append(df.count()) or dedupe_fn(df, *args)

    monkeypatch.setattr(quarantine, "keep_first", record_input_count(keep_first))
    monkeypatch.setattr(quarantine, "mark_repeats", record_input_count(mark_repeats))
    raw_df = select_columns(
        spark.range(0, ROWS, 1, 4),
        id="string(id)",
        code="CASE WHEN id < 9 THEN concat(id div 3, space(int(id))) WHEN id >= 12 THEN string(id) END",
        amount="if(id IN (0, 6, 7, 8, 20), '-1', '1')",
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        validated_df = quarantine.validate_rows(raw_df, SCREENING, {})
        accepted_rows = quarantine.get_accepted_rows(
            validated_df, SCREENING, raw_df
        ).collect()
        marked_rows = quarantine.reject_duplicates(
            validated_df, SCREENING, raw_df
        ).collect()
    reasons = dict.fromkeys(range(ROWS)) | EXPECTED_REASONS | {20: "negative"}
    assert sorted(row.id for row in accepted_rows) == [
        row_id for row_id, reason in reasons.items() if reason is None
    ]
    assert Counter((row.id, row.reject_reason) for row in marked_rows) == Counter(
        reasons.items()
    )
    assert input_counts == [min(contested, ROWS - 5), contested]
