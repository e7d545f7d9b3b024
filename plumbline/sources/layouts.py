"""Layouts of the ERP and CRM exports: the columns in file order, and the parser for each."""

from __future__ import annotations

from plumbline.functions.parsing import (
    Parser,
    decimal_parser,
    label_parser,
    parse_cost_code,
    parse_date,
    parse_int,
    parse_money,
    parse_one,
    parse_text,
    parse_yes,
    sentence_case,
    upper_case,
)
from plumbline.vocabulary import STAGE_BY_PREFIX

# A column is parsed as text unless its name has one of these type suffixes.
_PARSERS_BY_TYPE: dict[str, Parser] = {
    "": parse_text,
    "date": parse_date,
    "money": parse_money,
    "code": parse_cost_code,
    "int": parse_int,
    "quantity": decimal_parser(18, 2),
    "usage": decimal_parser(18, 3),
    "hours": decimal_parser(6, 1),
    "probability": decimal_parser(5, 2),
    "margin": decimal_parser(8, 4),
    "yes": parse_yes,
    "one": parse_one,
    "upper": upper_case,
    "sentence": sentence_case,
    "stage": label_parser(STAGE_BY_PREFIX),
}

# Exports required in every delivery.
_CORE_LAYOUTS = {
    "projects": """project_id project_name business_unit account_id pm_employee_id start_date:date
        planned_end_date:date original_contract_value:money status opportunity_id""",
    "employees": "employee_id full_name role business_unit is_field:one hire_date:date hourly_rate:money email",
    "opportunities": """opportunity_id account_id opportunity_name business_unit stage:stage amount:money
        probability:probability created_date:date expected_close_date:date closed_date:date owner lead_source""",
    "budget_lines": """budget_line_id project_id cost_code:code original_budget:money approved_co_budget:money
        revised_budget:money estimate_to_complete:money etc_updated_date:date""",
    "change_orders": """change_order_id project_id co_number:int description reason submitted_date:date
        decision_date:date status:sentence amount:money estimated_cost:money""",
    "actual_costs": "cost_id project_id cost_code:code period:date amount:money vendor_name source_system description",
    "billings": """billing_id project_id pay_app_no:int period_end:date invoice_no gross_billed:money
        retainage_held:money status submitted_date:date due_date:date paid_date:date""",
    "purchase_orders": """po_line_id po_number commitment_id project_id cost_code:code vendor_name item_description
        quantity:quantity uom unit_price:money ordered_amount:money order_date:date promised_date:date
        ship_date:date received_date:date status is_long_lead:yes""",
    "po_receipts": "receipt_id po_line_id receipt_date:date received_qty:quantity received_amount:money condition",
    "ap_invoices": """invoice_id invoice_no po_line_id project_id cost_code:code vendor_name invoice_date:date
        due_date:date amount:money paid_date:date status""",
    "safety_incidents": """incident_id project_id incident_date:date incident_type cause_category employee_id
        recordable_flag:upper days_away:int severity:int description""",
    "timecards": "timecard_id employee_id project_id week_ending:date regular_hours:hours overtime_hours:hours",
}

# Optional exports. Each one that is present enables its own tables, columns and checks.
_OPTIONAL_LAYOUTS = {
    "accounts": "account_id account_name segment region created_date:date",
    "bids": """bid_id opportunity_id bid_date:date bid_amount:money estimated_cost:money competitor_count:int result
        loss_reason bid_margin_pct:margin""",
    "cost_codes": "cost_code:code cost_code_name category division",
    "vendors": "vendor_id vendor_name vendor_type trade payment_terms_days:int",
    "commitments": """commitment_id project_id cost_code:code vendor_name commitment_type original_amount:money
        approved_changes:money status executed_date:date""",
    "subcontract_pay_apps": """sub_pay_app_id commitment_id project_id cost_code:code vendor_name period_end:date
        gross_billed:money retainage_held:money invoice_date:date due_date:date paid_amount:money paid_date:date
        status retainage_released:money retainage_release_date:date""",
    "equipment": "equipment_id equipment_name category ownership daily_rate:money vendor_name",
    "equipment_usage": """usage_id equipment_id project_id month_end:date days_used:int standby_days:int
        usage_cost:money""",
    "inventory_items": """item_id item_name uom on_hand_qty:quantity reorder_point:quantity reorder_qty:quantity
        unit_cost:money avg_daily_usage:usage lead_time_days:int preferred_vendor_name last_receipt_date:date
        as_of_date:date""",
    "rfis": """rfi_id project_id rfi_number:int subject discipline submitted_date:date due_date:date
        response_date:date status cost_impact_flag:yes schedule_impact_days:int ball_in_court""",
    "submittals": """submittal_id project_id spec_section description required_by_date:date submitted_date:date
        returned_date:date status cycle_count:int""",
    "schedule_milestones": """milestone_id project_id milestone_name planned_date:date forecast_date:date
        actual_date:date status""",
}


def _parse_layout(layout: str) -> dict[str, Parser]:
    column_specs = (column.partition(":") for column in layout.split())
    return {name: _PARSERS_BY_TYPE[type_name] for name, _, type_name in column_specs}


CORE_EXPORTS = tuple(_CORE_LAYOUTS)
OPTIONAL_EXPORTS = tuple(_OPTIONAL_LAYOUTS)
LAYOUTS = {
    export: _parse_layout(layout)
    for export, layout in (_CORE_LAYOUTS | _OPTIONAL_LAYOUTS).items()
}


def text_schema(export: str) -> str:
    """Return the export's fixed DDL schema. All columns are strings, so malformed values cannot fail the load."""
    return ", ".join(f"{column} string" for column in LAYOUTS[export])
