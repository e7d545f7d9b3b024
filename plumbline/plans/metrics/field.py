"""Field operations metrics: requests for information (RFIs), submittals and schedule milestones."""

from __future__ import annotations

from pyspark.sql import DataFrame

from plumbline.functions.aggregates import nulls_last, value_if, rounded_mean
from plumbline.functions.dates import days_between
from plumbline.functions.labels import case_label
from plumbline.operators.frames import select_columns, with_columns, aggregate_by
from plumbline.plans.warehouse import Warehouse, table

LATE_SLIP_DAYS = 30
AT_RISK_SLIP_DAYS = 7

_IS_UNANSWERED = "status = 'Open'"
_IS_UNDER_REVIEW = "status = 'Pending'"


@table("metrics", "staging.rfis")
def rfi_by_project(wh: Warehouse) -> DataFrame:
    """Count open and overdue RFIs per project, with average days open and response time."""
    return aggregate_by(
        wh["staging.rfis"],
        "project_id",
        rfis_total="count(*)",
        rfis_open=f"count_if({_IS_UNANSWERED})",
        rfis_overdue=f"count_if({_IS_UNANSWERED} AND due_date < {wh.today})",
        avg_days_open=rounded_mean(
            days_between("submitted_date", wh.today), 0, _IS_UNANSWERED
        ),
        avg_response_days=rounded_mean(
            days_between("submitted_date", "response_date"), 1, "status = 'Closed'"
        ),
        open_with_cost_impact=f"count_if({_IS_UNANSWERED} AND has_cost_impact)",
        open_schedule_impact_days=f"coalesce(sum({value_if('schedule_impact_days', _IS_UNANSWERED)}), 0)",
    )


@table("metrics", "staging.rfis")
def rfi_open_detail(wh: Warehouse) -> DataFrame:
    """Return open RFIs with the responsible party and days past due."""
    open_rfis = (
        wh["staging.rfis"].filter(_IS_UNANSWERED).drop("status", "response_date")
    )
    return with_columns(open_rfis, days_past_due=days_between("due_date", wh.today))


@table("metrics", "staging.submittals")
def submittal_by_project(wh: Warehouse) -> DataFrame:
    """Count pending, late and resubmitted submittals per project, with average review time."""
    return aggregate_by(
        wh["staging.submittals"],
        "project_id",
        submittals_total="count(*)",
        submittals_pending=f"count_if({_IS_UNDER_REVIEW})",
        submittals_late=f"count_if({_IS_UNDER_REVIEW} AND required_by_date < {wh.today})",
        resubmittals="count_if(cycle_count > 1)",
        avg_review_days=rounded_mean(
            days_between("submitted_date", "returned_date"), 1
        ),
    )


@table("metrics", "staging.schedule_milestones")
def milestone_detail(wh: Warehouse) -> DataFrame:
    """Return all milestones with `slip_days`, the number of days from the planned date to the forecast date."""
    return with_columns(
        wh["staging.schedule_milestones"],
        slip_days=days_between("planned_date", "forecast_date"),
    )


@table("metrics", "staging.schedule_milestones")
def schedule_by_project(wh: Warehouse) -> DataFrame:
    """Return each project's schedule status and its final and next open milestones, breaking ties by lowest ID."""
    milestone_struct = (
        "struct(milestone_id, milestone_name, planned_date, forecast_date, slip_days)"
    )
    latest_first = nulls_last("-unix_date(planned_date)", "milestone_id")
    earliest_open_first = value_if(
        nulls_last("planned_date", "milestone_id"), "actual_date IS NULL"
    )
    project_schedules = aggregate_by(
        wh["metrics.milestone_detail"],
        "project_id",
        milestones_total="count(*)",
        milestones_complete="count(actual_date)",
        worst_slip_days="max(slip_days)",
        closing=f"min_by({milestone_struct}, {latest_first})",
        upcoming=f"min_by({milestone_struct}, {earliest_open_first})",
    )
    return select_columns(
        project_schedules,
        "project_id",
        "milestones_total",
        "milestones_complete",
        "worst_slip_days",
        final_milestone_id="closing.milestone_id",
        final_milestone="closing.milestone_name",
        final_planned_date="closing.planned_date",
        final_forecast_date="closing.forecast_date",
        final_slip_days="closing.slip_days",
        next_milestone_id="upcoming.milestone_id",
        next_milestone="upcoming.milestone_name",
        next_planned_date="upcoming.planned_date",
        next_forecast_date="upcoming.forecast_date",
        schedule_status=case_label(
            (f"closing.slip_days > {LATE_SLIP_DAYS}", "Late"),
            (f"closing.slip_days > {AT_RISK_SLIP_DAYS}", "At risk"),
            otherwise="On track",
        ),
    )
