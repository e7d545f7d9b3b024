"""Accounts payable (AP) and accounts receivable (AR) balances and aging."""

from __future__ import annotations

from pyspark.sql import DataFrame

from plumbline.functions import Sql
from plumbline.functions.aggregates import total, sum_or_zero
from plumbline.functions.dates import aging_bucket, days_between
from plumbline.functions.numeric import to_wide_decimal
from plumbline.operators.frames import (
    select_columns,
    with_columns,
    union_by_name,
    aggregate_by,
)
from plumbline.operators.joins import lookup
from plumbline.plans import terms
from plumbline.plans.terms import NET_OF_RETAINAGE
from plumbline.plans.warehouse import Warehouse, table

IS_LONG_OVERDUE = "days_past_due > 90"


def _with_aging(items_df: DataFrame, as_of: Sql) -> DataFrame:
    return select_columns(
        items_df,
        "*",
        days_past_due=days_between("due_date", as_of),
        aging_bucket=aging_bucket("days_past_due"),
    )


def _balance_aggregates(prefix: str) -> dict[str, Sql]:
    return {
        f"{prefix}_open": total("amount_open"),
        f"{prefix}_overdue": sum_or_zero("amount_open", "days_past_due > 0"),
        f"{prefix}_over_90": sum_or_zero("amount_open", IS_LONG_OVERDUE),
    }


# Aggregates over `ap_open_items` and `ar_open_items`, for a job or for the whole portfolio.
PAYABLE_BALANCES = {
    **_balance_aggregates("ap"),
    "ap_held": sum_or_zero("amount_open", "is_held"),
}
RECEIVABLE_BALANCES = _balance_aggregates("ar")
AGING_TOTALS = {"items": "count(*)", "amount_open": total("amount_open")}


@table("metrics")
def ap_open_items(wh: Warehouse) -> DataFrame:
    """Unpaid vendor invoices and, if available, unpaid subcontractor pay applications, with aging."""

    def get_unpaid_items(
        export: str, id_column: str, invoice_no: Sql, amount_open: Sql, held_status: str
    ) -> DataFrame:
        return (
            wh[f"staging.{export}"]
            .filter(f"paid_date IS NULL AND invoice_date <= {wh.today}")
            .selectExpr(
                f"{id_column} AS reference_id",
                f"{invoice_no} AS invoice_no",
                "project_id",
                "vendor_std AS vendor_name",
                "invoice_date",
                "due_date",
                f"{amount_open} AS amount_open",
                "status",
                f"status = '{held_status}' AS is_held",
            )
        )

    items_df = get_unpaid_items(
        "ap_invoices", "invoice_id", "invoice_no", "amount", "On Hold"
    )
    if "staging.subcontract_pay_apps" in wh:
        amount_open = to_wide_decimal(f"{NET_OF_RETAINAGE} - coalesce(paid_amount, 0)")
        pay_apps_df = get_unpaid_items(
            "subcontract_pay_apps",
            "sub_pay_app_id",
            "string(NULL)",
            amount_open,
            "Disputed",
        )
        sources = {
            "Vendor invoice": items_df,
            "Subcontractor pay application": pay_apps_df,
        }
        items_df = union_by_name(
            with_columns(df, source=f"'{source}'") for source, df in sources.items()
        )
    return _with_aging(items_df, wh.today)


def _get_unpaid_billings(wh: Warehouse) -> DataFrame:
    unpaid_df = wh["staging.billings"].filter(
        f"paid_date IS NULL AND submitted_date <= {wh.today}"
    )
    items_df = unpaid_df.selectExpr(
        "project_id",
        "billing_id",
        "invoice_no",
        "pay_app_no",
        "submitted_date",
        "due_date",
        f"{NET_OF_RETAINAGE} AS amount_open",
        "retainage_held",
        "status",
    )
    return _with_aging(items_df, wh.today)


@table("metrics")
def ar_open_items(wh: Warehouse) -> DataFrame:
    """Unpaid pay applications billed to owners, net of retainage, with aging."""
    items_df = _get_unpaid_billings(wh)
    owners_df = aggregate_by(
        wh["staging.projects"], "project_id", account_id="min(account_id)"
    )
    receivables_df = lookup(items_df, owners_df, "project_id").select(
        "project_id", "account_id", *items_df.columns[1:]
    )
    return terms.with_master_columns(wh, receivables_df, "account_id", "account_name")


def get_open_items(wh: Warehouse) -> DataFrame:
    """Return the job, aging bucket, amount and `ledger` (AP or AR) of every open item."""
    ledgers = {"AP": wh["metrics.ap_open_items"], "AR": wh["metrics.ar_open_items"]}
    columns = ("project_id", "aging_bucket", "amount_open")
    return union_by_name(
        select_columns(df, *columns, ledger=f"'{name}'") for name, df in ledgers.items()
    )


@table("metrics")
def aging_summary(wh: Warehouse) -> DataFrame:
    """Open payables and receivables by aging bucket."""
    return aggregate_by(get_open_items(wh), ["ledger", "aging_bucket"], **AGING_TOTALS)
