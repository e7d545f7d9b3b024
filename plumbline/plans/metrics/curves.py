"""Monthly job metrics, compared with a plan that spreads the budget along an S-curve from start to planned end."""

from __future__ import annotations

from pyspark.sql import DataFrame

from plumbline.functions import Sql
from plumbline.functions.aggregates import value_if
from plumbline.functions.dates import month_ends_passed, months_between
from plumbline.functions.labels import case_when
from plumbline.functions.numeric import (
    to_wide_decimal,
    compare_ratio,
    exact_difference,
    with_double_fallback,
    exact_product,
    safe_divide,
    rounded_ratio,
    s_curve_weight,
)
from plumbline.operators.frames import (
    select_columns,
    with_columns,
    union_by_name,
    aggregate_by,
)
from plumbline.operators.timeseries import build_month_spine, add_running_totals
from plumbline.plans.warehouse import Warehouse, table

_FULL_WEIGHT = "(months * months * months)"


def _get_scheduled_jobs(wh: Warehouse) -> DataFrame:
    """Return `project_position` with `months` (planned duration) and `months_closed` (planned months that have ended)."""
    return select_columns(
        wh["metrics.project_position"],
        "*",
        months=f"{months_between('start_date', 'planned_end_date')} + 1",
        months_closed=f"greatest(least({month_ends_passed('start_date', wh.today)}, months), 0)",
    )


def _prorate(dollars: Sql, part: Sql, whole: Sql) -> Sql:
    """Return an expression for `dollars * part / whole`, rounded to the cent."""
    return rounded_ratio(exact_product(dollars, part), whole, 2)


def _projected_spend(spent: Sql, remaining: Sql, part: Sql, whole: Sql) -> Sql:
    return rounded_ratio(
        f"try_add({exact_product(spent, whole)}, {exact_product(remaining, part)})",
        whole,
        2,
    )


def _schedule_variance_points(earned: Sql, estimate: Sql, due: Sql, budget: Sql) -> Sql:
    variance_numerator = exact_difference(
        exact_product(earned, budget), exact_product(due, estimate)
    )
    return rounded_ratio(
        exact_product(100, variance_numerator), exact_product(estimate, budget), 1
    )


def _with_running_totals(spine_df: DataFrame, **amount_dfs: DataFrame) -> DataFrame:
    """Add a running total to the month spine for each named (job, date, amount) DataFrame. Dates must be month ends."""
    keys = ["project_id", "month_end"]
    entries_df = union_by_name(df.toDF(*keys, name) for name, df in amount_dfs.items())
    monthly_df = aggregate_by(
        entries_df, keys, **{name: f"sum({name})" for name in amount_dfs}
    )
    return add_running_totals(
        spine_df.join(monthly_df, keys, "left"),
        *keys,
        **{name: name for name in amount_dfs},
    )


@table("metrics")
def project_cost_curve(wh: Warehouse) -> DataFrame:
    """Planned, actual and forecast cumulative cost. The forecast spreads cost to complete over the remaining S-curve."""
    spine_df = build_month_spine(_get_scheduled_jobs(wh), "start_date", "months")
    cumulative_df = _with_running_totals(spine_df, spent=wh["metrics.cost_by_period"])
    weight_closed = s_curve_weight("months_closed", "months")
    weighted_df = with_columns(
        cumulative_df,
        is_closed="month_number <= months_closed",
        weight_since=f"{s_curve_weight('month_number', 'months')} - {weight_closed}",
        weight_left=f"{_FULL_WEIGHT} - {weight_closed}",
    )
    forecast = case_when(
        ("is_closed", "spent"),
        ("status = 'Completed'", "actual_cost_to_date"),
        otherwise=with_double_fallback(
            _projected_spend,
            "actual_cost_to_date",
            "cost_to_complete",
            "weight_since",
            "weight_left",
        ),
    )
    return select_columns(
        weighted_df,
        "project_id",
        "month_end",
        "month_number",
        budget_cum=with_double_fallback(
            _prorate,
            "revised_budget_cost",
            s_curve_weight("month_number", "months"),
            _FULL_WEIGHT,
        ),
        actual_cum=to_wide_decimal(value_if("spent", "is_closed")),
        forecast_cum=f"double({forecast})",
        eac="estimated_cost_at_completion",
    )


@table("metrics")
def project_billing_curve(wh: Warehouse) -> DataFrame:
    """Cumulative cost, billings and earned revenue over closed months, restated using the current cost forecast."""
    cumulative_df = _with_running_totals(
        build_month_spine(_get_scheduled_jobs(wh), "start_date", "months_closed"),
        spent=wh["metrics.cost_by_period"],
        billed=wh["staging.billings"].select(
            "project_id", "period_end", "gross_billed"
        ),
    )
    estimate = "estimated_cost_at_completion"
    prorated_revenue = with_double_fallback(
        _prorate, "revised_contract_value", "spent", estimate
    )
    earned_revenue = case_when(
        (compare_ratio("spent", estimate, "<", 1), prorated_revenue),
        otherwise="revised_contract_value",
    )
    return select_columns(
        cumulative_df,
        "project_id",
        "month_end",
        cost_cum=to_wide_decimal("spent"),
        billed_cum=to_wide_decimal("billed"),
        earned_cum=f"double({earned_revenue})",
    )


def compute_schedule_variances(wh: Warehouse) -> DataFrame:
    """Add planned S-curve progress and schedule variance to `project_position`, without building a month spine."""
    planned_cost = _prorate(
        "revised_budget_cost", s_curve_weight("months_closed", "months"), _FULL_WEIGHT
    )
    planned_df = select_columns(
        _get_scheduled_jobs(wh),
        "*",
        planned_cost=value_if(
            planned_cost, "months_closed >= 1 AND revised_budget_cost <> 0"
        ),
        due="coalesce(planned_cost, 1)",
        whole="if(planned_cost IS NULL, 1, revised_budget_cost)",
    )
    return select_columns(
        planned_df,
        "*",
        planned_pct_complete=safe_divide("planned_cost", "revised_budget_cost"),
        schedule_variance_pts=with_double_fallback(
            _schedule_variance_points,
            "earned_cost",
            "estimated_cost_at_completion",
            "due",
            "whole",
        ),
    )


@table("metrics")
def project_schedule_variance(wh: Warehouse) -> DataFrame:
    """Percent complete versus plan at the last closed month. Jobs without a plan are compared against 100%."""
    columns = (
        "project_id",
        "status",
        "planned_pct_complete",
        "pct_complete",
        "schedule_variance_pts",
    )
    return compute_schedule_variances(wh).select(*columns)
