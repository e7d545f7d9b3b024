"""The data quality check suite, organized into groups. Each group is a function that takes the run parameters."""

from __future__ import annotations

from plumbline.params import RunParams
from plumbline.quality.checks.mart import mart_integrity
from plumbline.quality.checks.metrics import business_exceptions, metric_consistency
from plumbline.quality.checks.raw import raw_profile
from plumbline.quality.checks.staging import (
    staging_keys,
    staging_ranges,
    staging_required,
)
from plumbline.quality.checks.totals import reconciliation
from plumbline.quality.runner import Check

CHECK_GROUPS = (
    raw_profile,
    staging_keys,
    staging_required,
    staging_ranges,
    reconciliation,
    mart_integrity,
    metric_consistency,
    business_exceptions,
)


def get_all_checks(params: RunParams) -> list[Check]:
    """Return all 101 checks. Nine of them apply only to optional exports."""
    return [check for group in CHECK_GROUPS for check in group(params)]
