"""Procurement metrics: delivery performance and three-way matching of purchase order (PO) lines, receipts and invoices."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame

from plumbline.functions.aggregates import (
    value_if,
    rounded_mean,
    count_ratio,
    deterministic_sum,
    total,
    sum_or_zero,
)
from plumbline.functions.dates import days_between
from plumbline.functions.labels import case_label
from plumbline.functions.numeric import to_wide_decimal, compare_ratio, safe_divide
from plumbline.operators.frames import (
    select_columns,
    with_columns,
    union_by_name,
    aggregate_by,
    zero_if_null,
)
from plumbline.operators.joins import left_join_all
from plumbline.plans import terms
from plumbline.plans.warehouse import Warehouse, table

UNINVOICED_GRACE_DAYS = 30
DUE_SOON_DAYS = 30
PRICE_TOLERANCE = Decimal("0.05")

NOT_INVOICED = "Received, not invoiced"
NOT_RECEIVED = "Invoiced, not received"
OVERPRICED = "Invoice above received value (>5%)"
EXCEPTION_TYPES = (NOT_INVOICED, NOT_RECEIVED, OVERPRICED)

IS_DELIVERED = "status = 'Received'"
IS_ON_TIME = "days_late_delivered <= 0"
ON_TIME_RATE = count_ratio(IS_ON_TIME, IS_DELIVERED)
_IS_LIVE = "status <> 'Cancelled'"

# Vendors invoice once per delivery, so amounts are comparable only when the receipt and invoice counts match.
_IS_COMPARABLE = "receipt_count = invoice_count AND received_amount > 0"
_OVERCHARGE = "invoiced_amount - received_amount"
IS_OVERPRICED = f"({_IS_COMPARABLE} AND {compare_ratio(_OVERCHARGE, 'received_amount', '>', PRICE_TOLERANCE)})"

# Vendor scorecard aggregations over `po_line_status`.
VENDOR_SCORES = {
    "po_lines": f"count_if({_IS_LIVE})",
    "ordered_amount": sum_or_zero("ordered_amount", _IS_LIVE),
    "delivered_lines": f"count_if({IS_DELIVERED})",
    "on_time_rate": ON_TIME_RATE,
    "avg_days_late": rounded_mean("days_late_delivered", 1),
    "overdue_open_lines": "count_if(is_overdue_open)",
    "overdue_open_amount": sum_or_zero("ordered_amount", "is_overdue_open"),
    "avg_price_variance_pct": safe_divide(
        deterministic_sum("price_variance_pct"), "count(price_variance_pct)"
    ),
    "on_hold_amount": sum_or_zero("on_hold_amount"),
}


def _aggregate_receipts_and_invoices(
    receipts: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Count and sum staged receipts and invoices per PO line, unioning them first so only one shuffle is needed."""
    documents = union_by_name(
        [
            receipts.select(
                "po_line_id", "receipt_date", "received_qty", "received_amount"
            ),
            invoices.select("po_line_id", "invoice_date", "amount", "status"),
        ]
    )
    return aggregate_by(
        documents,
        "po_line_id",
        receipt_count="count(receipt_date)",
        received_qty=sum_or_zero("received_qty"),
        received_amount=sum_or_zero("received_amount"),
        last_receipt_date="max(receipt_date)",
        invoice_count="count(invoice_date)",
        invoiced_amount=sum_or_zero("amount"),
        on_hold_amount=sum_or_zero("amount", "status = 'On Hold'"),
    )


@table("metrics")
def po_line_status(wh: Warehouse) -> DataFrame:
    """Join PO lines to receipt and invoice totals and derive delivery status, match flags and price variance."""
    wh.fetch(["staging.purchase_orders", "staging.po_receipts", "staging.ap_invoices"])
    document_totals = _aggregate_receipts_and_invoices(
        terms.get_dated_receipts(wh), wh["staging.ap_invoices"]
    )
    po_lines = wh["staging.purchase_orders"].selectExpr(
        "po_line_id",
        "project_id",
        "vendor_std AS vendor_name",
        "cost_code",
        "po_number",
        "item_description",
        "is_long_lead",
        "status",
        "ordered_amount",
        "order_date",
        "promised_date",
        "ship_date",
        "received_date",
    )
    zero_fill_columns = [
        column
        for column in document_totals.columns
        if column not in ("po_line_id", "last_receipt_date")
    ]
    is_past_grace_period = (
        f"{days_between('last_receipt_date', wh.today)} > {UNINVOICED_GRACE_DAYS}"
    )
    line_statuses = select_columns(
        zero_if_null(
            left_join_all(po_lines, [document_totals], "po_line_id"), *zero_fill_columns
        ),
        "*",
        is_open=terms.IS_OPEN_ORDER,
        days_late_delivered=value_if(
            days_between("promised_date", "received_date"), IS_DELIVERED
        ),
        is_overdue_open=f"is_open AND promised_date < {wh.today}",
        days_overdue=value_if(
            days_between("promised_date", wh.today), "is_overdue_open"
        ),
        received_not_invoiced=f"receipt_count > invoice_count AND {is_past_grace_period}",
        invoiced_not_received=f"receipt_count = 0 AND invoice_count > 0 AND {_IS_LIVE}",
        price_variance_pct=value_if(
            safe_divide(_OVERCHARGE, "received_amount"), _IS_COMPARABLE
        ),
    )
    with_vendor = terms.with_master_columns(
        wh, line_statuses, "vendor_name", "vendor_type"
    )
    return terms.with_master_columns(wh, with_vendor, "cost_code", "cost_code_name")


@table("metrics")
def vendor_scorecard(wh: Warehouse) -> DataFrame:
    """Aggregate order volume, on-time delivery, overdue orders, price variance and on-hold invoices per vendor."""
    scores = aggregate_by(wh["metrics.po_line_status"], "vendor_name", **VENDOR_SCORES)
    return terms.with_master_columns(wh, scores, "vendor_name", "vendor_type")


@table("metrics")
def long_lead_watch(wh: Warehouse) -> DataFrame:
    """Return open long-lead PO lines with a delivery risk label."""
    return select_columns(
        wh["metrics.po_line_status"].filter("is_open AND is_long_lead"),
        "po_line_id",
        "project_id",
        "po_number",
        "vendor_name",
        "item_description",
        "ordered_amount",
        "status",
        "order_date",
        "promised_date",
        "ship_date",
        "days_overdue",
        risk=case_label(
            ("is_overdue_open", "Overdue"),
            (
                f"{days_between(wh.today, 'promised_date')} <= {DUE_SOON_DAYS}",
                f"Due within {DUE_SOON_DAYS} days",
            ),
            otherwise="On order",
        ),
    )


def with_match_exceptions(line_statuses: DataFrame) -> DataFrame:
    """Add the three-way match exception type (null if there is none) and amount to `po_line_status` rows."""
    return with_columns(
        line_statuses,
        exception_type=case_label(
            ("received_not_invoiced", NOT_INVOICED),
            ("invoiced_not_received", NOT_RECEIVED),
            (IS_OVERPRICED, OVERPRICED),
        ),
        exception_amount=to_wide_decimal(
            f"if(received_not_invoiced, greatest(-({_OVERCHARGE}), 0), {_OVERCHARGE})"
        ),
    )


@table("metrics")
def three_way_match_exceptions(wh: Warehouse) -> DataFrame:
    """Return PO lines that fail the three-way match. Exception types are mutually exclusive, so one scan is enough."""
    return select_columns(
        with_match_exceptions(wh["metrics.po_line_status"]).filter(
            "exception_type IS NOT NULL"
        ),
        "exception_type",
        "po_line_id",
        "project_id",
        "vendor_name",
        "item_description",
        "exception_amount",
        age_days=value_if(
            days_between("last_receipt_date", wh.today), "received_not_invoiced"
        ),
    )


@table("metrics")
def project_procurement(wh: Warehouse) -> DataFrame:
    """Aggregate PO amounts, open and overdue lines and on-time rate per project, plus commitments if available."""
    po_aggs = {
        "po_ordered_to_date": total("ordered_amount", _IS_LIVE),
        "po_received_value": total("received_amount"),
        "po_invoiced_value": total("invoiced_amount"),
        "open_order_value": total("ordered_amount", "is_open"),
        "open_lines": "count_if(is_open)",
        "overdue_open_lines": "count_if(is_overdue_open)",
        "overdue_open_amount": total("ordered_amount", "is_overdue_open"),
        "long_lead_open_lines": "count_if(is_open AND is_long_lead)",
    }
    po_totals = aggregate_by(
        wh["metrics.po_line_status"], "project_id", **po_aggs, on_time_rate=ON_TIME_RATE
    )
    projects = zero_if_null(
        left_join_all(
            wh["staging.projects"].select("project_id"), [po_totals], "project_id"
        ),
        *po_aggs,
    )
    if "staging.commitments" not in wh:
        return projects
    commitment_totals = aggregate_by(
        wh["staging.commitments"],
        "project_id",
        committed_total=total(terms.COMMITTED_TOTAL),
        committed_subcontract=total(
            terms.COMMITTED_TOTAL, "commitment_type = 'Subcontract'"
        ),
        committed_po=total(terms.COMMITTED_TOTAL, "commitment_type = 'Purchase Order'"),
    )
    released_ratio = safe_divide("po_ordered_to_date", "committed_po")
    return with_columns(
        left_join_all(projects, [commitment_totals], "project_id"),
        po_released_pct=released_ratio,
    )
