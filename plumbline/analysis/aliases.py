"""Entity resolution for vendor aliases that name normalization cannot match, such as typos and acquisitions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from plumbline.functions.aggregates import sum_or_zero
from plumbline.operators.components import component_roots
from plumbline.operators.frames import select_columns, with_columns, aggregate_by
from plumbline.operators.joins import left_join_all, lookup
from plumbline.plans import Warehouse
from plumbline.session import checkpoint_dataframe


def group_vendor_aliases(wh: Warehouse) -> DataFrame:
    """Group canonical vendors into connected components, linking two when one invoices the other's order line.

    Returns each vendor with its group's name (the first vendor in sort order), size and total ordered amount.
    """
    orders = wh["staging.purchase_orders"]
    invoices = select_columns(
        wh["staging.ap_invoices"], "po_line_id", invoiced_by="vendor_std"
    ).distinct()
    edges = lookup(
        invoices, orders.select("po_line_id", "vendor_std"), "po_line_id", "inner"
    ).drop("po_line_id")
    vendors = left_join_all(
        wh["staging.vendor_map"].select("vendor_std").distinct(),
        [
            component_roots(edges).toDF("vendor_std", "group_name"),
            aggregate_by(orders, "vendor_std", ordered="sum(ordered_amount)"),
        ],
        "vendor_std",
    )
    members = checkpoint_dataframe(
        with_columns(vendors, group_name="coalesce(group_name, vendor_std)")
    )
    groups = aggregate_by(
        members,
        "group_name",
        group_size="count(*)",
        group_ordered_amount=sum_or_zero("ordered"),
    )
    return lookup(members, groups, "group_name").selectExpr(
        "vendor_std AS vendor_name", *groups.columns
    )
