"""Data quality checks for staging: key uniqueness, referential integrity, required columns and value ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame

from plumbline import vocabulary
from plumbline.functions.labels import any_null, is_in
from plumbline.operators.frames import aggregate_by
from plumbline.operators.joins import lookup
from plumbline.params import RunParams
from plumbline.plans.rules import (
    MAX_DAYS_IN_MONTH,
    MAX_OVERTIME_HOURS,
    MAX_REGULAR_HOURS,
)
from plumbline.quality.runner import Check
from plumbline.quality.terms import (
    ViolationCount,
    ForeignKey,
    Measure,
    View,
    build_foreign_key_view,
    count_orphans,
    count_rows_where,
    count_unique_key_violations,
)

# Check ID -> staging table -> columns that form a unique key.
_UNIQUE_KEYS = {
    "STG-001": {"actual_costs": "cost_id"},
    "STG-002": {"billings": "billing_id"},
    "STG-003": {"billings": "project_id invoice_no"},
    "STG-004": {"change_orders": "change_order_id"},
    "STG-005": {"timecards": "timecard_id"},
    "STG-006": {"safety_incidents": "incident_id"},
    "STG-007": {"opportunities": "opportunity_id"},
    "STG-008": {"bids": "bid_id"},
    "STG-009": {"projects": "project_id"},
    "STG-010": {"employees": "employee_id"},
    "STG-011": {"budget_lines": "project_id cost_code"},
    "STG-012": {"accounts": "account_id", "cost_codes": "cost_code"},
}

# Check ID -> staging table -> columns that must not be null.
_REQUIRED_COLUMNS = {
    "STG-030": {"actual_costs": "project_id cost_code period amount"},
    "STG-031": {"billings": "project_id invoice_no period_end gross_billed"},
    "STG-032": {
        "projects": "project_name business_unit start_date planned_end_date original_contract_value status"
    },
    "STG-033": {"budget_lines": "original_budget revised_budget estimate_to_complete"},
    "STG-034": {"change_orders": "amount submitted_date status"},
    "STG-035": {"opportunities": "stage amount probability business_unit"},
    "STG-036": {
        "safety_incidents": "incident_date incident_type recordable_flag",
        "timecards": "week_ending regular_hours",
    },
    "STG-066": {"reject_ledger": "reject_reason source_key raw_row_json"},
}

_PROJECT_FK = ForeignKey("project_id", "staging.projects")
_COST_CODE_FK = ForeignKey("cost_code", "staging.cost_chart")
_EMPLOYEE_FK = ForeignKey("employee_id", "staging.employees")
_OPTIONAL_EMPLOYEE_FK = ForeignKey("employee_id", "staging.employees", optional=True)
_MANAGER_FK = ForeignKey("pm_employee_id", "staging.employees", "employee_id")
_ACCOUNT_FK = ForeignKey("account_id", "staging.accounts")
_OPPORTUNITY_FK = ForeignKey("opportunity_id", "staging.opportunities")
_OPTIONAL_OPPORTUNITY_FK = ForeignKey(
    "opportunity_id", "staging.opportunities", optional=True
)
_VENDOR_FK = ForeignKey("vendor_std", "staging.vendors", "vendor_name")


def _summarise_vendor_keys(vendor_map: DataFrame) -> DataFrame:
    return aggregate_by(
        vendor_map,
        "vendor_key",
        copies="count(*)",
        is_split="min(vendor_std) <> max(vendor_std)",
    )


def _get_cost_periods_with_start_date(
    costs: DataFrame, projects: DataFrame
) -> DataFrame:
    periods = aggregate_by(costs, ["project_id", "period"], copies="count(*)")
    return lookup(periods, projects.select("project_id", "start_date"), "project_id")


def _referential_check(
    check_id: str, name: str, description: str, *terms: ViolationCount
) -> Check:
    return Check(check_id, name, "referential", description, terms)


def _format_table_columns(columns_by_table: dict[str, str]) -> str:
    return "; ".join(
        f"{table} ({', '.join(columns.split())})"
        for table, columns in columns_by_table.items()
    )


def staging_keys(params: RunParams) -> list[Check]:
    """Return key uniqueness and referential integrity checks for the staging tables."""
    costs_view = build_foreign_key_view(
        "staging.actual_costs", _PROJECT_FK, _COST_CODE_FK
    )
    timecards_view = build_foreign_key_view(
        "staging.timecards", _PROJECT_FK, _EMPLOYEE_FK
    )
    incidents_view = build_foreign_key_view(
        "staging.safety_incidents", _PROJECT_FK, _OPTIONAL_EMPLOYEE_FK
    )
    projects_view = build_foreign_key_view(
        "staging.projects", _MANAGER_FK, _OPTIONAL_OPPORTUNITY_FK
    )
    vendor_keys = View(("staging.vendor_map",), _summarise_vendor_keys)
    uniqueness_checks = [
        Check(
            check_id,
            f"unique_{'_'.join(' '.join(keys_by_table.values()).split())}",
            "uniqueness",
            f"These keys are unique and never null: {_format_table_columns(keys_by_table)}.",
            [
                count_unique_key_violations(f"staging.{table}", *key.split())
                for table, key in keys_by_table.items()
            ],
        )
        for check_id, keys_by_table in _UNIQUE_KEYS.items()
    ]
    return [
        *uniqueness_checks,
        Check(
            "STG-013",
            "one_name_per_vendor",
            "consistency",
            "No vendor match key has two canonical spellings.",
            [ViolationCount(Measure(vendor_keys, "count_if(is_split)"))],
        ),
        _referential_check(
            "STG-020",
            "costs_have_jobs",
            "Each cost belongs to a known job.",
            count_orphans(costs_view, _PROJECT_FK),
        ),
        _referential_check(
            "STG-021",
            "costs_have_codes",
            "Each cost has a code of the chart.",
            count_orphans(costs_view, _COST_CODE_FK),
        ),
        _referential_check(
            "STG-022",
            "billings_have_jobs",
            "Each billing belongs to a known job.",
            count_orphans(build_foreign_key_view("staging.billings", _PROJECT_FK)),
        ),
        _referential_check(
            "STG-023",
            "change_orders_have_jobs",
            "Each change order belongs to a known job.",
            count_orphans(build_foreign_key_view("staging.change_orders", _PROJECT_FK)),
        ),
        _referential_check(
            "STG-024",
            "timecards_resolve",
            "Each timecard names a known job and a known person.",
            count_orphans(timecards_view, _PROJECT_FK),
            count_orphans(timecards_view, _EMPLOYEE_FK),
        ),
        _referential_check(
            "STG-025",
            "incidents_resolve",
            "Each incident names a known job, and a known person or nobody.",
            count_orphans(incidents_view, _PROJECT_FK),
            count_orphans(incidents_view, _OPTIONAL_EMPLOYEE_FK),
        ),
        _referential_check(
            "STG-026",
            "sales_resolve",
            "Each deal has a known account, and each bid a staged deal.",
            count_orphans(build_foreign_key_view("staging.opportunities", _ACCOUNT_FK)),
            count_orphans(build_foreign_key_view("staging.bids", _OPPORTUNITY_FK)),
        ),
        _referential_check(
            "STG-027",
            "budgets_resolve",
            "Each budget line and commitment names a known job and a code of the chart.",
            *(
                count_orphans(
                    build_foreign_key_view(
                        f"staging.{table}", _PROJECT_FK, _COST_CODE_FK
                    )
                )
                for table in ("budget_lines", "commitments")
            ),
        ),
        _referential_check(
            "STG-028",
            "jobs_resolve",
            "Each job has a known manager and owner, and a staged deal or none.",
            count_orphans(projects_view, _MANAGER_FK),
            count_orphans(projects_view, _OPTIONAL_OPPORTUNITY_FK),
            count_orphans(build_foreign_key_view("staging.projects", _ACCOUNT_FK)),
        ),
        _referential_check(
            "STG-070",
            "vendors_are_listed",
            "The vendor of each order line and invoice is in the vendor master.",
            *(
                count_orphans(build_foreign_key_view(f"staging.{table}", _VENDOR_FK))
                for table in ("purchase_orders", "ap_invoices")
            ),
        ),
    ]


def staging_required(params: RunParams) -> list[Check]:
    """Return not-null checks for the required columns of the staging tables and the reject ledger."""
    return [
        Check(
            check_id,
            f"complete_{'_and_'.join(columns_by_table)}",
            "null_check",
            f"These fields are never null: {_format_table_columns(columns_by_table)}.",
            [
                count_rows_where(f"staging.{table}", any_null(*columns.split()))
                for table, columns in columns_by_table.items()
            ],
        )
        for check_id, columns_by_table in _REQUIRED_COLUMNS.items()
    ]


def _count_disallowed_values(
    table: str, **allowed_values: tuple[str, ...]
) -> ViolationCount:
    return count_rows_where(
        f"staging.{table}",
        f"NOT ({' AND '.join(is_in(*pair) for pair in allowed_values.items())})",
    )


def staging_ranges(params: RunParams) -> list[Check]:
    """Return range, allowed-value and date-order checks for the staging tables."""
    costs_table = "staging.actual_costs"
    opportunities_table = "staging.opportunities"
    change_orders_table = "staging.change_orders"
    purchase_orders_table = "staging.purchase_orders"
    cost_periods = View(
        (costs_table, "staging.projects"), _get_cost_periods_with_start_date
    )
    return [
        Check(
            "STG-040",
            "negative_costs_are_credits",
            "range",
            "A cost below zero is described as a credit memo.",
            [count_rows_where(costs_table, "amount < 0 AND is_credit_memo IS FALSE")],
        ),
        Check(
            "STG-041",
            "no_future_costs",
            "range",
            "Cost periods end by the as-of date.",
            [count_rows_where(costs_table, f"period > {params.today}")],
        ),
        Check(
            "STG-042",
            "no_early_costs",
            "range",
            "Cost periods do not end before their job's first month does.",
            [ViolationCount(cost_periods.rows("period < last_day(start_date)"))],
            severity="warn",
        ),
        Check(
            "STG-043",
            "billings_in_range",
            "range",
            "Retainage lies between zero and a gross that is not negative.",
            [
                count_rows_where(
                    "staging.billings",
                    "least(gross_billed, retainage_held, gross_billed - retainage_held) < 0",
                )
            ],
        ),
        Check(
            "STG-044",
            "hours_in_range",
            "range",
            "Timecard hours are within the weekly limits.",
            [
                count_rows_where(
                    "staging.timecards",
                    f"least(regular_hours, overtime_hours) < 0 OR regular_hours > {MAX_REGULAR_HOURS}"
                    f" OR overtime_hours > {MAX_OVERTIME_HOURS}",
                )
            ],
        ),
        Check(
            "STG-045",
            "probabilities_in_range",
            "range",
            "Probabilities run from 0, when lost, to 1, when won.",
            [
                count_rows_where(
                    opportunities_table, "probability NOT BETWEEN 0 AND 1"
                ),
                count_rows_where(
                    opportunities_table,
                    "probability <> CASE stage WHEN 'Won' THEN 1 WHEN 'Lost' THEN 0 END",
                ),
            ],
        ),
        Check(
            "STG-046",
            "labels_are_listed",
            "consistency",
            "Units, statuses, stages, types and flags are known labels.",
            [
                _count_disallowed_values(
                    "projects",
                    business_unit=vocabulary.BUSINESS_UNITS,
                    status=vocabulary.PROJECT_STATUSES,
                ),
                _count_disallowed_values(
                    "opportunities",
                    business_unit=vocabulary.BUSINESS_UNITS,
                    stage=vocabulary.STAGES,
                ),
                _count_disallowed_values(
                    "change_orders", status=vocabulary.CHANGE_ORDER_STATUSES
                ),
                _count_disallowed_values(
                    "safety_incidents",
                    incident_type=vocabulary.INCIDENT_TYPES,
                    recordable_flag=("Y", "N"),
                ),
            ],
        ),
        Check(
            "STG-047",
            "decisions_are_dated",
            "consistency",
            "A change order has a decision date, not before its submission, exactly if it is no longer pending.",
            [
                count_rows_where(change_orders_table, "decision_date < submitted_date"),
                count_rows_where(
                    change_orders_table,
                    "(status = 'Pending') <> (decision_date IS NULL)",
                ),
            ],
        ),
        Check(
            "STG-048",
            "budgets_add_up",
            "consistency",
            "A revised budget is the original one plus approved changes.",
            [
                count_rows_where(
                    "staging.budget_lines",
                    "abs(revised_budget - (original_budget + approved_co_budget)) > 0.01",
                )
            ],
        ),
        Check(
            "STG-049",
            "jobs_take_time",
            "consistency",
            "A job is planned to end after it starts.",
            [count_rows_where("staging.projects", "planned_end_date <= start_date")],
        ),
        Check(
            "STG-071",
            "quantities_in_range",
            "range",
            "Prices, quantities, stock and days of use are possible.",
            [
                count_rows_where(
                    purchase_orders_table, "unit_price < 0 OR quantity <= 0"
                ),
                count_rows_where("staging.po_receipts", "received_qty <= 0"),
                count_rows_where("staging.subcontract_pay_apps", "gross_billed < 0"),
                count_rows_where("staging.inventory_items", "on_hand_qty < 0"),
                count_rows_where(
                    "staging.equipment_usage",
                    f"least(days_used, standby_days) < 0 OR greatest(days_used, standby_days) > {MAX_DAYS_IN_MONTH}",
                ),
            ],
        ),
        Check(
            "STG-072",
            "dates_in_order",
            "logic",
            "Promises, deliveries, answers and invoices have possible dates.",
            [
                count_rows_where(
                    purchase_orders_table,
                    "least(promised_date, received_date) < order_date",
                ),
                count_rows_where(
                    "staging.ap_invoices", f"invoice_date > {params.today}"
                ),
                count_rows_where("staging.rfis", "response_date < submitted_date"),
            ],
        ),
    ]
