"""Sales funnel metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from plumbline.functions.aggregates import count_ratio, total, sum_or_zero
from plumbline.functions.labels import label_position
from plumbline.functions.numeric import safe_divide
from plumbline.operators.frames import aggregate_by
from plumbline.plans import terms
from plumbline.plans.terms import IS_OPEN_DEAL, WEIGHTED_AMOUNT
from plumbline.plans.warehouse import Warehouse, table
from plumbline.vocabulary import STAGES

IS_WON = "stage = 'Won'"
IS_CLOSED = "stage IN ('Won', 'Lost')"


@table("metrics")
def opportunities_by_stage(wh: Warehouse) -> DataFrame:
    """Aggregate opportunity count, amount and probability-weighted amount by business unit and stage."""
    return aggregate_by(
        wh["staging.opportunities"],
        ["business_unit", "stage"],
        stage_order=label_position("stage", STAGES),
        opportunity_count="count(*)",
        total_amount=total("amount"),
        weighted_amount=total(WEIGHTED_AMOUNT, scale=4),
    )


@table("metrics")
def win_rate_by_unit(wh: Warehouse) -> DataFrame:
    """Compute each business unit's open opportunity totals and its win rate on closed ones, by count and by value."""
    return aggregate_by(
        wh["staging.opportunities"],
        "business_unit",
        open_count=f"count_if({IS_OPEN_DEAL})",
        open_amount=sum_or_zero("amount", IS_OPEN_DEAL),
        weighted_open_amount=sum_or_zero(WEIGHTED_AMOUNT, IS_OPEN_DEAL, scale=4),
        won_count=f"count_if({IS_WON})",
        lost_count="count_if(stage = 'Lost')",
        win_rate=count_ratio(IS_WON, IS_CLOSED),
        win_rate_by_value=safe_divide(
            total("amount", IS_WON), total("amount", IS_CLOSED)
        ),
    )


@table("metrics", "staging.bids")
def latest_bid(wh: Warehouse) -> DataFrame:
    """Return the latest bid for each opportunity, with its amount and margin."""
    return terms.get_latest_bids(wh["staging.bids"])
