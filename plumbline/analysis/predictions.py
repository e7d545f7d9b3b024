"""Predict deal win probability and late delivery risk.

Both models train on outcomes before a cutoff date. Records with later outcomes form a holdout set that is scored
alongside the open records, so predictions can be evaluated against actual outcomes.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame

from plumbline.analysis.odds import OddsModel
from plumbline.functions import Sql
from plumbline.functions.dates import date_literal
from plumbline.operators.frames import with_columns
from plumbline.plans import Warehouse
from plumbline.plans.metrics.procurement import IS_DELIVERED
from plumbline.plans.metrics.sales import IS_CLOSED, IS_WON
from plumbline.plans.terms import IS_OPEN_ORDER

# To avoid leakage, use only features known when the deal or order is created. Sizes are bucketed by powers of two.
DEAL_FEATURES = {
    "source": "lead_source",
    "unit": "business_unit",
    "seller": "owner",
    "account": "account_id",
    "size": "floor(log2(amount))",
    "season": "quarter(created_date)",
}
ORDER_FEATURES = {
    "vendor": "vendor_std",
    "job": "project_id",
    "vendor_on_job": "to_json(array(vendor_std, project_id))",
    "trade": "cost_code",
    "long_lead": "is_long_lead",
    "lead_time": "floor(log2(datediff(promised_date, order_date)))",
    "size": "floor(log2(ordered_amount))",
}


def _resolve_cutoff(wh: Warehouse, cutoff: date | None) -> Sql:
    """Return the cutoff as a date literal. The default holds out the as-of date's quarter and the previous one."""
    return date_literal(
        cutoff or wh.params.at_quarter_end(-2).as_of + timedelta(days=1)
    )


def win_probabilities(wh: Warehouse, cutoff: date | None = None) -> DataFrame:
    """Predict the win probability of each deal that had not closed before the cutoff."""
    deals = with_columns(
        wh["staging.opportunities"],
        is_training=f"({IS_CLOSED} AND closed_date < {_resolve_cutoff(wh, cutoff)}) IS TRUE",
        is_holdout=f"({IS_CLOSED}) IS TRUE",
    )
    model = OddsModel.fit(deals.filter("is_training"), IS_WON, DEAL_FEATURES)
    scored = model.score(deals.filter("NOT is_training"), "win_probability")
    return scored.select(
        "opportunity_id", "stage", "amount", "is_holdout", "win_probability"
    )


def late_probabilities(wh: Warehouse, cutoff: date | None = None) -> DataFrame:
    """Predict the late delivery probability of each order line that is open or was received on or after the cutoff."""
    is_received = f"{IS_DELIVERED} AND received_date IS NOT NULL"
    po_lines = with_columns(
        wh["staging.purchase_orders"].filter(
            f"promised_date IS NOT NULL AND ({is_received} OR {IS_OPEN_ORDER})"
        ),
        is_training=f"{is_received} AND received_date < {_resolve_cutoff(wh, cutoff)}",
        is_holdout=is_received,
    )
    model = OddsModel.fit(
        po_lines.filter("is_training"), "received_date > promised_date", ORDER_FEATURES
    )
    scored = model.score(po_lines.filter("NOT is_training"), "late_probability")
    return scored.selectExpr(
        "po_line_id",
        "project_id",
        "vendor_std AS vendor_name",
        "is_holdout",
        "late_probability",
    )
