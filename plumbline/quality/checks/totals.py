"""Checks that reconcile row counts and totals across the raw exports, staging, the reject ledger and the mart."""

from __future__ import annotations

from plumbline.functions.aggregates import value_if
from plumbline.functions.parsing import parse_money
from plumbline.params import RunParams
from plumbline.plans.rules import VALIDATED_EXPORTS
from plumbline.plans.terms import HOURS_WORKED
from plumbline.quality.runner import Check
from plumbline.quality.terms import Reconciliation, Measure, expect_equal, measure
from plumbline.sources.layouts import LAYOUTS

_LEDGER = "staging.reject_ledger"

# Staging table -> mart table that is loaded with all of its rows.
_MART_TABLE_BY_EXPORT = {
    "projects": "dim_project",
    "actual_costs": "fact_cost",
    "billings": "fact_billing",
    "budget_lines": "fact_budget",
    "change_orders": "fact_change_order",
    "opportunities": "fact_opportunity",
    "safety_incidents": "fact_safety",
    "commitments": "fact_commitment",
    "subcontract_pay_apps": "fact_sub_pay_app",
    "equipment_usage": "fact_equipment_usage",
    "inventory_items": "fact_inventory",
    "rfis": "fact_rfi",
    "submittals": "fact_submittal",
    "schedule_milestones": "fact_milestone",
}


def _reconcile_row_counts(export: str) -> Reconciliation:
    rejected = (
        [-measure(_LEDGER, f"count_if(source_table = '{export}')")]
        if export in VALIDATED_EXPORTS
        else []
    )
    return expect_equal(
        (measure(f"raw.{export}"), *rejected), measure(f"staging.{export}")
    )


def _raw_minus_rejected_measures(export: str, column: str) -> tuple[Measure, Measure]:
    """Return measures for an export's raw total and the negated total of its rows in the reject ledger."""
    rejected_amount = value_if(
        f"get_json_object(raw_row_json, '$.{column}')", f"source_table = '{export}'"
    )
    return measure(f"raw.{export}", f"sum({parse_money(column)})"), -measure(
        _LEDGER, f"sum({parse_money(rejected_amount)})"
    )


def _reconciliation_check(
    check_id: str, name: str, description: str, *terms: Reconciliation
) -> Check:
    return Check(check_id, name, "reconciliation", description, terms)


def reconciliation(params: RunParams) -> list[Check]:
    """Return cross-layer reconciliation checks. Each side of a comparison is computed from its own layer."""
    net_raw_cost = _raw_minus_rejected_measures("actual_costs", "amount")
    staged_cost = measure("staging.actual_costs", "sum(amount)")
    mart_cost = measure("mart.fact_cost", "sum(actual_cost)")
    staged_billing = measure("staging.billings", "sum(gross_billed)")
    return [
        _reconciliation_check(
            "STG-060",
            "cost_rows_accounted_for",
            "Every raw cost row is either staged or in the ledger.",
            _reconcile_row_counts("actual_costs"),
        ),
        _reconciliation_check(
            "STG-061",
            "billing_rows_accounted_for",
            "Every raw billing row is either staged or in the ledger.",
            _reconcile_row_counts("billings"),
        ),
        _reconciliation_check(
            "STG-062",
            "screened_rows_accounted_for",
            "Every row of an export with reject rules is accounted for.",
            *map(_reconcile_row_counts, VALIDATED_EXPORTS),
        ),
        _reconciliation_check(
            "STG-063",
            "other_rows_all_staged",
            "Every row of an export without reject rules is staged.",
            *(
                _reconcile_row_counts(export)
                for export in LAYOUTS
                if export not in VALIDATED_EXPORTS
            ),
        ),
        _reconciliation_check(
            "STG-064",
            "cost_dollars_accounted_for",
            "Staged cost is delivered cost less quarantined cost.",
            expect_equal(net_raw_cost, staged_cost),
        ),
        _reconciliation_check(
            "STG-065",
            "billing_dollars_accounted_for",
            "Staged billings are delivered less quarantined billings.",
            expect_equal(
                _raw_minus_rejected_measures("billings", "gross_billed"), staged_billing
            ),
        ),
        _reconciliation_check(
            "MRT-010",
            "mart_rows_match_staging",
            "Mart tables have as many rows as the staged tables behind them.",
            *(
                expect_equal(
                    measure(f"staging.{staging_table}"), measure(f"mart.{mart_table}")
                )
                for staging_table, mart_table in _MART_TABLE_BY_EXPORT.items()
            ),
        ),
        _reconciliation_check(
            "MRT-011",
            "mart_cost_matches_staging",
            "The cost fact holds all staged cost.",
            expect_equal(staged_cost, mart_cost),
        ),
        _reconciliation_check(
            "MRT-012",
            "mart_cost_matches_exports",
            "The cost fact holds delivered cost less quarantined cost.",
            expect_equal(net_raw_cost, mart_cost),
        ),
        _reconciliation_check(
            "MRT-013",
            "mart_billings_match_staging",
            "The billing fact holds all staged billings.",
            expect_equal(
                staged_billing, measure("mart.fact_billing", "sum(gross_billed)")
            ),
        ),
        _reconciliation_check(
            "MRT-014",
            "mart_hours_match_staging",
            "The hours fact holds all staged hours.",
            expect_equal(
                measure("staging.timecards", f"sum({HOURS_WORKED})"),
                measure("mart.fact_hours", "sum(hours)"),
            ),
        ),
        _reconciliation_check(
            "MRT-015",
            "mart_budget_matches_staging",
            "The budget fact holds all staged revised budgets.",
            expect_equal(
                *(
                    measure(table, "sum(revised_budget)")
                    for table in ("staging.budget_lines", "mart.fact_budget")
                )
            ),
        ),
    ]
