"""Data quality checks for the star schema."""

from __future__ import annotations

from plumbline.functions.dates import date_key
from plumbline.functions.labels import any_null
from plumbline.params import RunParams
from plumbline.plans.marts import DIMENSIONS
from plumbline.plans.warehouse import DEFINITIONS
from plumbline.quality.runner import Check
from plumbline.quality.terms import (
    ForbiddenColumns,
    ForeignKey,
    expect_aggregate,
    build_foreign_key_view,
    count_orphans,
    count_duplicate_keys,
    count_rows_where,
    count_unique_key_violations,
)
from plumbline.vocabulary import CONFIDENTIAL_COLUMNS

MAX_COST_AGE_DAYS = 35

_DIMENSION_BY_KEY = {
    "date_key": "mart.dim_date",
    **{key: dimension for key, (dimension, _) in DIMENSIONS.items()},
}

# Grain columns of each job fact table, and the ID column of each purchasing and field fact table.
_GRAINS = {
    "fact_cost": "cost_id",
    "fact_billing": "billing_id",
    "fact_change_order": "change_order_id",
    "fact_opportunity": "opportunity_id",
    "fact_safety": "incident_id",
    "fact_hours": "project_key date_key",
    "fact_budget": "project_key cost_code_key",
}
_DOCUMENT_IDS = {
    "fact_purchase_order": "po_line_id",
    "fact_receipt": "receipt_id",
    "fact_ap_invoice": "invoice_id",
    "fact_commitment": "commitment_id",
    "fact_sub_pay_app": "sub_pay_app_id",
    "fact_equipment_usage": "usage_id",
    "fact_rfi": "rfi_id",
    "fact_submittal": "submittal_id",
    "fact_milestone": "milestone_id",
}

# Per fact table, the foreign keys that must exist in their dimensions, and the keys only checked for nulls.
_FOREIGN_KEYS = {
    "fact_cost": "project_key cost_code_key date_key",
    "fact_billing": "project_key date_key",
    "fact_budget": "project_key cost_code_key",
    "fact_change_order": "project_key",
    "fact_safety": "project_key date_key",
    "fact_hours": "project_key date_key",
    "fact_opportunity": "account_key",
}
_NON_NULL_KEYS = {
    "fact_purchase_order": "project_key vendor_key cost_code_key",
    "fact_commitment": "project_key vendor_key",
    "fact_equipment_usage": "project_key equipment_key",
    "fact_rfi": "project_key",
    "fact_submittal": "project_key",
    "fact_milestone": "project_key",
}


def mart_integrity(params: RunParams) -> list[Check]:
    """Return checks for key uniqueness, referential integrity, date gaps, cost freshness and confidential columns."""
    po_line_fk = ForeignKey("po_line_id", "mart.fact_purchase_order")
    freshness_cutoff_key = date_key(f"date_sub({params.today}, {MAX_COST_AGE_DAYS})")
    return [
        Check(
            "MRT-001",
            "dimension_keys_unique",
            "uniqueness",
            "No dimension repeats a surrogate key.",
            [
                count_unique_key_violations(dimension, key)
                for key, dimension in _DIMENSION_BY_KEY.items()
            ],
        ),
        Check(
            "MRT-002",
            "facts_keep_their_grain",
            "uniqueness",
            "Each job fact has one row per key of its grain.",
            [
                count_unique_key_violations(f"mart.{fact}", *grain.split())
                for fact, grain in _GRAINS.items()
            ],
        ),
        Check(
            "MRT-003",
            "fact_keys_resolve",
            "referential",
            "The keys of job facts are found in their dimensions.",
            [
                count_orphans(
                    build_foreign_key_view(
                        f"mart.{fact}",
                        *(
                            ForeignKey(key, _DIMENSION_BY_KEY[key])
                            for key in keys.split()
                        ),
                    )
                )
                for fact, keys in _FOREIGN_KEYS.items()
            ],
        ),
        Check(
            "MRT-004",
            "jobs_are_complete",
            "null_check",
            "Each job has an owner, a manager, a bid cost and a margin.",
            [
                count_rows_where(
                    "mart.dim_project",
                    any_null(
                        "account_id",
                        "pm_employee_key",
                        "original_budget_cost",
                        "original_margin_pct",
                    ),
                ),
                count_orphans(
                    build_foreign_key_view(
                        "mart.dim_project",
                        ForeignKey("account_id", "mart.dim_account", optional=True),
                    )
                ),
            ],
        ),
        Check(
            "MRT-005",
            "calendar_is_whole",
            "completeness",
            "The calendar skips no day.",
            [
                expect_aggregate(
                    "mart.dim_date",
                    "date_add(min(date), int(count(DISTINCT date)) - 1) = max(date)",
                )
            ],
        ),
        Check(
            "MRT-006",
            "nothing_confidential",
            "governance",
            "No mart table has a pay rate or an email column.",
            [
                ForbiddenColumns(name, CONFIDENTIAL_COLUMNS)
                for name in DEFINITIONS
                if name.startswith("mart.")
            ],
        ),
        Check(
            "MRT-016",
            "costs_are_fresh",
            "freshness",
            f"The newest cost is at most {MAX_COST_AGE_DAYS} days old.",
            [
                expect_aggregate(
                    "mart.fact_cost", f"max(date_key) >= {freshness_cutoff_key}"
                )
            ],
            severity="warn",
        ),
        Check(
            "MRT-050",
            "document_ids_unique",
            "uniqueness",
            "No purchasing or field fact repeats an id.",
            [
                count_duplicate_keys(f"mart.{fact}", id_column)
                for fact, id_column in _DOCUMENT_IDS.items()
            ],
        ),
        Check(
            "MRT-051",
            "receipts_have_lines",
            "referential",
            "Each receipt's order line is in the mart.",
            [count_orphans(build_foreign_key_view("mart.fact_receipt", po_line_fk))],
        ),
        Check(
            "MRT-052",
            "invoices_have_lines",
            "referential",
            "Each vendor invoice's order line is in the mart.",
            [count_orphans(build_foreign_key_view("mart.fact_ap_invoice", po_line_fk))],
        ),
        Check(
            "MRT-053",
            "pay_apps_have_commitments",
            "referential",
            "Each pay application's commitment is in the mart.",
            [
                count_orphans(
                    build_foreign_key_view(
                        "mart.fact_sub_pay_app",
                        ForeignKey("commitment_id", "mart.fact_commitment"),
                    )
                )
            ],
        ),
        Check(
            "MRT-054",
            "document_keys_filled",
            "referential",
            "Purchasing and field facts have all their keys.",
            [
                count_rows_where(f"mart.{fact}", any_null(*keys.split()))
                for fact, keys in _NON_NULL_KEYS.items()
            ],
        ),
    ]
