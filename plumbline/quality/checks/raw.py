"""Profiling checks for the raw exports. Row-level issues are informational because staging handles them."""

from __future__ import annotations

from plumbline.functions.labels import is_in
from plumbline.functions.parsing import (
    COST_CODE_PATTERN,
    ISO_DATE_PATTERN,
    matches_pattern,
    parse_date,
    parse_double,
    parse_money,
    parse_text,
)
from plumbline.params import RunParams
from plumbline.plans.rules import MAX_REGULAR_HOURS
from plumbline.quality.runner import Check
from plumbline.quality.terms import (
    ViolationCount,
    ForeignKey,
    Term,
    expect_aggregate,
    build_foreign_key_view,
    measure,
    count_orphans,
    count_rows_where,
    count_unique_key_violations,
)
from plumbline.sources.layouts import LAYOUTS
from plumbline.vocabulary import STAGES

# Main foreign key of each profiled export: (child export, foreign key column, parent export).
_FOREIGN_KEYS = (
    ("actual_costs", "project_id", "projects"),
    ("change_orders", "project_id", "projects"),
    ("safety_incidents", "project_id", "projects"),
    ("timecards", "employee_id", "employees"),
    ("opportunities", "account_id", "accounts"),
    ("bids", "opportunity_id", "opportunities"),
)


def _info_check(
    check_id: str, name: str, kind: str, description: str, *terms: Term
) -> Check:
    return Check(check_id, name, kind, description, terms, severity="info")


def raw_profile(params: RunParams) -> list[Check]:
    """Return checks that verify no export is empty and count the source issues staging will fix or quarantine."""
    costs_table = "raw.actual_costs"
    billings_table = "raw.billings"
    return [
        Check(
            "RAW-001",
            "exports_not_empty",
            "row_count",
            "No export is empty.",
            [expect_aggregate(f"raw.{export}", "count(*) > 0") for export in LAYOUTS],
        ),
        _info_check(
            "RAW-002",
            "blank_cost_codes",
            "null_check",
            "Cost postings without a cost code.",
            count_rows_where(costs_table, f"{parse_text('cost_code')} IS NULL"),
        ),
        _info_check(
            "RAW-003",
            "irregular_cost_codes",
            "format",
            "Cost codes written otherwise than NN-NNN.",
            count_rows_where(
                costs_table,
                f"trim(cost_code) <> '' AND NOT {matches_pattern('cost_code', COST_CODE_PATTERN)}",
            ),
        ),
        _info_check(
            "RAW-004",
            "formatted_amounts",
            "format",
            "Cost amounts with a leading dollar sign or with commas.",
            count_rows_where(
                costs_table, "startswith(amount, '$') OR contains(amount, ',')"
            ),
        ),
        _info_check(
            "RAW-005",
            "irregular_dates",
            "format",
            "Cost and billing periods written otherwise than YYYY-MM-DD.",
            count_rows_where(
                costs_table, f"NOT {matches_pattern('period', ISO_DATE_PATTERN)}"
            ),
            count_rows_where(
                billings_table, f"NOT {matches_pattern('period_end', ISO_DATE_PATTERN)}"
            ),
        ),
        _info_check(
            "RAW-006",
            "vendor_respellings",
            "consistency",
            "Rows that spell their vendor in a minority way.",
            ViolationCount(
                measure(
                    "staging.vendor_map",
                    "sum(if(raw_name = vendor_std, 0, raw_occurrences))",
                )
            ),
        ),
        _info_check(
            "RAW-007",
            "resent_invoices",
            "uniqueness",
            "Billings beyond one per job and invoice number.",
            count_unique_key_violations(billings_table, "project_id", "invoice_no"),
        ),
        _info_check(
            "RAW-008",
            "negative_amounts",
            "range",
            "Costs and billings below zero, whether credits or errors.",
            count_rows_where(
                costs_table, f"contains(amount, '-') AND {parse_money('amount')} < 0"
            ),
            count_rows_where(
                billings_table,
                f"contains(gross_billed, '-') AND {parse_money('gross_billed')} < 0",
            ),
        ),
        _info_check(
            "RAW-009",
            "unknown_parents",
            "referential",
            "Rows whose job, person, account or deal is not exported.",
            *(
                count_orphans(
                    build_foreign_key_view(
                        f"raw.{child}",
                        ForeignKey(column, f"raw.{parent}", read=parse_text),
                    )
                )
                for child, column, parent in _FOREIGN_KEYS
            ),
        ),
        _info_check(
            "RAW-010",
            "future_costs",
            "range",
            "Cost postings for a period after the as-of date.",
            count_rows_where(costs_table, f"{parse_date('period')} > {params.today}"),
        ),
        _info_check(
            "RAW-011",
            "implausible_hours",
            "range",
            f"Timecards with regular hours outside 0 to {MAX_REGULAR_HOURS}.",
            count_rows_where(
                "raw.timecards",
                f"{parse_double('regular_hours')} NOT BETWEEN 0 AND {MAX_REGULAR_HOURS}",
            ),
        ),
        _info_check(
            "RAW-012",
            "irregular_stages",
            "consistency",
            "Deals whose stage is not spelled as a standard label.",
            count_rows_where("raw.opportunities", f"NOT {is_in('stage', STAGES)}"),
        ),
    ]
