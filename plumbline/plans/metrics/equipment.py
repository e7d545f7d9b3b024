"""Equipment utilisation and plant inventory metrics."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame

from plumbline.functions.aggregates import value_if, total, sum_or_zero
from plumbline.functions.labels import case_label
from plumbline.functions.numeric import (
    to_wide_decimal,
    compare_ratio,
    safe_divide,
    rounded_ratio,
)
from plumbline.operators.frames import Keys, select_columns, key_list, aggregate_by
from plumbline.plans import terms
from plumbline.plans.warehouse import Warehouse, table

WORKING_DAYS_PER_MONTH = 22
LOW_STOCK_FACTOR = Decimal("1.25")
BELOW_REORDER_POINT = "Below reorder point"

UTILIZATION = safe_divide(
    "sum(days_used)", f"{WORKING_DAYS_PER_MONTH} * sum(unit_months)"
)
NEEDS_REORDER = f"reorder_status = '{BELOW_REORDER_POINT}'"
_IS_RENTED = "ownership = 'Rented'"
_UNIT_COLUMNS = ("equipment_name", "category", "ownership", "daily_rate")
_EXPORTS = ("staging.equipment", "staging.equipment_usage")


def _aggregate_usage(wh: Warehouse, keys: Keys) -> DataFrame:
    """Aggregate usage with a non-null `month_end` and join equipment master data. `keys` must include `equipment_id`."""
    usage = aggregate_by(
        wh["staging.equipment_usage"].filter("month_end IS NOT NULL"),
        keys,
        unit_months="count(*)",
        days_used="sum(days_used)",
        standby_days="sum(standby_days)",
        usage_cost=total("usage_cost"),
    )
    enriched_usage = terms.with_master_columns(
        wh, usage, "equipment_id", *_UNIT_COLUMNS
    )
    return enriched_usage.select(
        *key_list(keys),
        *_UNIT_COLUMNS,
        "unit_months",
        "days_used",
        "standby_days",
        "usage_cost",
    )


@table("metrics", *_EXPORTS)
def equipment_usage_detail(wh: Warehouse) -> DataFrame:
    """Compute additive measures per project and equipment unit, so utilisation can be recomputed in any rollup."""
    usage = _aggregate_usage(wh, ["project_id", "equipment_id"])
    return select_columns(
        usage,
        "*",
        rented_idle_cost=to_wide_decimal(
            f"if({_IS_RENTED}, standby_days * daily_rate, 0)"
        ),
    )


@table("metrics", *_EXPORTS)
def equipment_by_unit(wh: Warehouse) -> DataFrame:
    """Compute utilisation and cost per equipment unit. Rented units have an idle cost, as rent accrues on standby days."""
    return select_columns(
        _aggregate_usage(wh, "equipment_id"),
        "* EXCEPT (usage_cost)",
        utilization=safe_divide("days_used", f"{WORKING_DAYS_PER_MONTH} * unit_months"),
        usage_cost="usage_cost",
        rented_idle_cost=to_wide_decimal(
            value_if("standby_days * daily_rate", _IS_RENTED)
        ),
    )


@table("metrics", *_EXPORTS)
def equipment_by_project(wh: Warehouse) -> DataFrame:
    """Aggregate equipment utilisation, idle rental cost and usage cost (total, rented and owned) per project."""
    return aggregate_by(
        wh["metrics.equipment_usage_detail"],
        "project_id",
        units_used="count(*)",
        usage_cost=total("usage_cost"),
        utilization=UTILIZATION,
        standby_days="sum(standby_days)",
        rented_idle_cost=sum_or_zero("rented_idle_cost"),
        rented_cost=sum_or_zero("usage_cost", _IS_RENTED),
        owned_cost=sum_or_zero("usage_cost", "ownership = 'Owned'"),
    )


@table("metrics", "staging.inventory_items")
def inventory_status(wh: Warehouse) -> DataFrame:
    """Flag inventory items that are below their reorder point or at risk of a stockout within the lead time."""
    is_below_reorder_point = "reorder_point - on_hand_qty > 0"
    return select_columns(
        wh["staging.inventory_items"].withColumnRenamed(
            "preferred_vendor_std", "preferred_vendor"
        ),
        "*",
        stock_value="double(on_hand_qty * unit_cost)",
        days_of_cover=f"double({rounded_ratio('on_hand_qty', 'avg_daily_usage', 1)})",
        reorder_status=case_label(
            (is_below_reorder_point, BELOW_REORDER_POINT),
            (f"{LOW_STOCK_FACTOR} * reorder_point - on_hand_qty > 0", "Low"),
            otherwise="OK",
        ),
        stockout_risk=compare_ratio(
            "on_hand_qty", "avg_daily_usage", "<", "lead_time_days"
        ),
        shortfall_to_reorder_point="double(greatest(reorder_point - on_hand_qty, 0))",
        suggested_order_value=value_if(
            "double(reorder_qty * unit_cost)", is_below_reorder_point
        ),
    )
