"""Standalone entry points that run each analysis directly on an exports directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumbline.analysis import aliases, predictions, sketches
from plumbline.plans import Warehouse


def approx_workforce(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Estimate distinct workers, a non-additive metric, per business unit and month and at each rollup level."""
    return sketches.workforce(Warehouse.over(spark, exports_dir))


def approx_delivery_lateness(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Estimate each vendor's median and 90th-percentile delivery delay."""
    return sketches.delivery_lateness(Warehouse.over(spark, exports_dir))


def vendor_alias_groups(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Group vendor names that are linked by one vendor invoicing another's order lines."""
    wh = Warehouse.over(spark, exports_dir).storing(
        "staging.vendor_map", "staging.purchase_orders"
    )
    return aliases.group_vendor_aliases(wh)


def win_probability_model(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Train on closed deals and predict win probabilities for open deals and a recent holdout set."""
    return predictions.win_probabilities(Warehouse.over(spark, exports_dir))


def late_delivery_model(spark: SparkSession, exports_dir: str) -> DataFrame:
    """Train on past orders and predict late delivery risk for open order lines and a recent holdout set."""
    return predictions.late_probabilities(
        Warehouse.over(spark, exports_dir).storing("staging.purchase_orders")
    )
