"""Validation rules and reject reasons for each export. Rules are listed in order of precedence."""

from __future__ import annotations

from plumbline.functions import Sql
from plumbline.functions.labels import any_null
from plumbline.functions.parsing import parse_text, vendor_match_key
from plumbline.operators.quarantine import (
    DeduplicationRule,
    ForeignKeyRule,
    RejectRule,
    ValidationSpec,
)
from plumbline.params import RunParams
from plumbline.sources.layouts import LAYOUTS

MAX_REGULAR_HOURS = 80
MAX_OVERTIME_HOURS = 40
MAX_DAYS_IN_MONTH = 31

_PROJECT_FK_RULE = ForeignKeyRule(
    "orphan_project_fk", "project_id", "staging.projects", to_master=True
)
_ORDER_LINE_FK_RULE = ForeignKeyRule(
    "orphan_po_fk", "po_line_id", "staging.purchase_orders", may_crowd=True
)

# Exports whose rows stay quarantined while they are future-dated, mapped to (date column, reject reason).
DATED_EXPORTS = {
    "actual_costs": ("period", "future_period"),
    "ap_invoices": ("invoice_date", "future_invoice_date"),
    "safety_incidents": ("incident_date", "future_incident_date"),
}

_DEDUPLICATION_RULES = {
    "billings": DeduplicationRule("duplicate_invoice", ("project_id", "invoice_no")),
    "purchase_orders": DeduplicationRule("duplicate_po_line", ("po_line_id",)),
    "po_receipts": DeduplicationRule("duplicate_receipt", ("receipt_id",)),
    "ap_invoices": DeduplicationRule(
        "duplicate_vendor_invoice", ("vendor_match", "invoice_no")
    ),
    "schedule_milestones": DeduplicationRule("duplicate_milestone", ("milestone_id",)),
}

_DERIVED_COLUMNS = {
    "actual_costs": {
        "is_credit_memo": f"contains(lower({parse_text('raw_description')}), 'credit memo')"
    }
}

# Match keys and canonical vendor names are one-to-one, so deduplication does not need the vendor map.
_HELPER_COLUMNS = {
    "ap_invoices": {"vendor_match": vendor_match_key(parse_text("raw_vendor_name"))}
}


def _reject_unparseable(*columns: str) -> RejectRule:
    return RejectRule("unparseable_value", any_null(*columns))


def _reject_unless(reason: str, *conditions: Sql) -> RejectRule:
    """Build a rule that rejects rows where any condition is false or null."""
    return RejectRule(reason, f"({' AND '.join(conditions)}) IS NOT TRUE")


def _reject_future_dates(export: str, as_of_date: Sql) -> RejectRule:
    date_column, reason = DATED_EXPORTS[export]
    return RejectRule(reason, f"{date_column} > {as_of_date}")


def _rules(as_of_date: Sql) -> dict[str, tuple[RejectRule | ForeignKeyRule, ...]]:
    return {
        "opportunities": (
            ForeignKeyRule(
                "orphan_account_fk", "account_id", "staging.accounts", may_crowd=True
            ),
            RejectRule("invalid_stage", "stage IS NULL AND trim(raw_stage) <> ''"),
            _reject_unparseable("amount", "probability"),
        ),
        "change_orders": (
            _PROJECT_FK_RULE,
            _reject_unparseable("amount", "submitted_date"),
        ),
        "actual_costs": (
            _reject_unless("missing_cost_code", "trim(raw_cost_code) <> ''"),
            RejectRule("invalid_cost_code_format", any_null("cost_code")),
            RejectRule("unparseable_period_or_amount", any_null("period", "amount")),
            _PROJECT_FK_RULE,
            ForeignKeyRule("orphan_cost_code_fk", "cost_code", "staging.cost_chart"),
            _reject_future_dates("actual_costs", as_of_date),
            RejectRule(
                "negative_amount_without_credit_memo",
                "amount < 0 AND NOT is_credit_memo",
            ),
        ),
        "billings": (
            _PROJECT_FK_RULE,
            _reject_unparseable("gross_billed", "period_end"),
            RejectRule(
                "negative_amount_without_credit_memo",
                "gross_billed < 0 AND lower(status) <> 'credit'",
            ),
        ),
        "purchase_orders": (
            _PROJECT_FK_RULE,
            _reject_unless("invalid_quantity", "quantity > 0"),
            _reject_unparseable("order_date", "ordered_amount"),
            RejectRule("received_before_order", "received_date < order_date"),
        ),
        "po_receipts": (
            _ORDER_LINE_FK_RULE,
            _reject_unless("invalid_quantity", "received_qty > 0"),
        ),
        "ap_invoices": (
            _ORDER_LINE_FK_RULE,
            _reject_unparseable("amount", "invoice_date"),
            _reject_future_dates("ap_invoices", as_of_date),
        ),
        "safety_incidents": (
            _PROJECT_FK_RULE,
            ForeignKeyRule(
                "orphan_employee_fk",
                "employee_id",
                "staging.employees",
                optional=True,
                may_crowd=True,
            ),
            _reject_future_dates("safety_incidents", as_of_date),
        ),
        "timecards": (
            ForeignKeyRule(
                "orphan_employee_fk", "employee_id", "staging.employees", to_master=True
            ),
            _PROJECT_FK_RULE,
            _reject_unless(
                "hours_out_of_range",
                f"regular_hours BETWEEN 0 AND {MAX_REGULAR_HOURS}",
                f"overtime_hours BETWEEN 0 AND {MAX_OVERTIME_HOURS}",
            ),
        ),
        "bids": (
            ForeignKeyRule(
                "orphan_opportunity_fk",
                "opportunity_id",
                "staging.opportunities",
                may_crowd=True,
            ),
            _reject_unparseable("bid_amount"),
        ),
        "subcontract_pay_apps": (
            _PROJECT_FK_RULE,
            ForeignKeyRule(
                "orphan_commitment_fk",
                "commitment_id",
                "staging.commitments",
                may_crowd=True,
            ),
            _reject_unparseable("gross_billed", "period_end"),
            RejectRule("negative_gross_billed", "gross_billed < 0"),
        ),
        "equipment_usage": (
            ForeignKeyRule(
                "orphan_equipment_fk",
                "equipment_id",
                "staging.equipment",
                may_crowd=True,
            ),
            _PROJECT_FK_RULE,
            _reject_unless(
                "days_out_of_range",
                f"days_used BETWEEN 0 AND {MAX_DAYS_IN_MONTH}",
                f"standby_days BETWEEN 0 AND {MAX_DAYS_IN_MONTH}",
            ),
        ),
        "inventory_items": (
            _reject_unparseable("on_hand_qty"),
            RejectRule("negative_on_hand", "on_hand_qty < 0"),
        ),
        "rfis": (
            _PROJECT_FK_RULE,
            RejectRule("response_before_submission", "response_date < submitted_date"),
        ),
        "submittals": (_PROJECT_FK_RULE,),
        "schedule_milestones": (_PROJECT_FK_RULE,),
    }


# Exports whose rows can be quarantined; all other exports are staged without filtering.
VALIDATED_EXPORTS = tuple(_rules("NULL"))


def get_validation_spec(export: str, params: RunParams) -> ValidationSpec:
    """Return the export's parsing and validation spec for the run's as-of date."""
    columns = {
        column: parse(f"raw_{column}") for column, parse in LAYOUTS[export].items()
    } | _DERIVED_COLUMNS.get(export, {})
    rules = _rules(params.today).get(export, ())
    return ValidationSpec(
        export,
        tuple(LAYOUTS[export]),
        columns,
        rules,
        _DEDUPLICATION_RULES.get(export),
        _HELPER_COLUMNS.get(export, {}),
    )
