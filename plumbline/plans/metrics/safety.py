"""Safety metrics: incident rates, causes and clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame

from plumbline.functions import Sql
from plumbline.functions.aggregates import total
from plumbline.functions.numeric import safe_divide
from plumbline.operators.frames import Keys, select_columns, aggregate_by, zero_if_null
from plumbline.operators.joins import left_join_all, lookup
from plumbline.operators.timeseries import add_forward_totals
from plumbline.plans import terms
from plumbline.plans.terms import HOURS_WORKED, IS_RECORDABLE
from plumbline.plans.warehouse import Warehouse, table

# The total recordable incident rate (TRIR) is normalised to 100 full-time workers per year.
HOURS_PER_100_WORKER_YEARS = 200_000
TRAILING_DAYS = 365
_SPANS = ("all", "12m")


def incident_rate(recordables: Sql, hours: Sql) -> Sql:
    """Build the TRIR expression, which is null when no hours were worked."""
    return safe_divide(f"{recordables} * {HOURS_PER_100_WORKER_YEARS}D", hours)


@table("metrics")
def safety_detail(wh: Warehouse) -> DataFrame:
    """Return incidents with a non-null date for drill-down, excluding the employee and narrative columns."""
    return terms.get_dated_incidents(wh).select(
        "project_id",
        "incident_date",
        "incident_id",
        "incident_type",
        "cause_category",
        "severity",
        "recordable_flag",
        "days_away",
    )


@table("metrics")
def safety_by_project(wh: Warehouse) -> DataFrame:
    """Compute each project's all-time and trailing 12-month TRIR, and its peak incident count in a rolling window."""
    cutoff = f"date_sub({wh.today}, {TRAILING_DAYS})"
    hour_aggs = {
        "hours_all": total(HOURS_WORKED, scale=1),
        "hours_12m": total(HOURS_WORKED, f"week_ending > {cutoff}", scale=1),
    }
    hours = aggregate_by(terms.get_dated_timecards(wh), "project_id", **hour_aggs)

    daily_counts = aggregate_by(
        terms.get_dated_incidents(wh),
        ["project_id", "incident_date"],
        incidents="count(*)",
        recordables=f"count_if({IS_RECORDABLE})",
    )
    rolling_counts = add_forward_totals(
        daily_counts,
        "project_id",
        "incident_date",
        wh.params.cluster_days,
        in_window="incidents",
    )
    incident_aggs = {
        "incidents_all": "sum(incidents)",
        "recordables_all": "sum(recordables)",
        "incidents_12m": f"sum(if(incident_date > {cutoff}, incidents, 0))",
        "recordables_12m": f"sum(if(incident_date > {cutoff}, recordables, 0))",
    }
    incidents = aggregate_by(
        rolling_counts,
        "project_id",
        **incident_aggs,
        peak_incidents_in_window="max(in_window)",
        peak_window_start="min_by(incident_date, struct(-in_window, incident_date))",
    )

    projects = left_join_all(
        wh["staging.projects"].select("project_id"), [hours, incidents], "project_id"
    )
    metric_exprs = []
    for period in _SPANS:
        rate = incident_rate(f"recordables_{period}", f"hours_{period}")
        metric_exprs += [
            f"hours_{period}",
            f"incidents_{period}",
            f"recordables_{period}",
            f"{rate} AS trir_{period}",
        ]
    return select_columns(
        zero_if_null(projects, *hour_aggs, *incident_aggs),
        "project_id",
        *metric_exprs,
        "peak_incidents_in_window",
        "peak_window_start",
        is_cluster=f"(peak_incidents_in_window >= {wh.params.cluster_incidents}) IS TRUE",
    )


def aggregate_safety_rates(project_safety: DataFrame, keys: Keys = ()) -> DataFrame:
    """Aggregate `safety_by_project` rows by `keys`. Rates are recomputed from the totals, never averaged."""
    aggs = {}
    for period in _SPANS:
        aggs[f"hours_{period}"] = total(f"hours_{period}", scale=1)
        aggs[f"incidents_{period}"] = f"sum(incidents_{period})"
        aggs[f"recordables_{period}"] = f"sum(recordables_{period})"
        aggs[f"trir_{period}"] = incident_rate(
            f"sum(recordables_{period})", f"sum(hours_{period})"
        )
    return aggregate_by(project_safety, keys, **aggs)


@table("metrics")
def safety_by_unit(wh: Warehouse) -> DataFrame:
    """Compute TRIR per business unit. Hours and incidents are attributed to the project's unit, not the employee's."""
    project_units = wh["staging.projects"].select("project_id", "business_unit")
    return aggregate_safety_rates(
        wh["metrics.safety_by_project"].join(project_units, "project_id"),
        "business_unit",
    )


@table("metrics")
def safety_by_cause(wh: Warehouse) -> DataFrame:
    """Count incidents by project, cause and type to show where they are concentrated."""
    group_keys = ["project_id", "cause_category", "incident_type"]
    incident_counts = aggregate_by(
        terms.get_dated_incidents(wh), group_keys, incidents="count(*)"
    )
    project_units = wh["staging.projects"].select("project_id", "business_unit")
    return lookup(incident_counts, project_units, "project_id").select(
        "business_unit", *incident_counts.columns
    )
