"""Weekly alerts: flags on active jobs that need attention, and portfolio-wide watch items."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions import Sql
from plumbline.functions.aggregates import total, sum_or_zero
from plumbline.functions.labels import format_money, format_percent, quoted, sentence
from plumbline.functions.numeric import to_wide_decimal, compare_ratio, safe_divide
from plumbline.operators.frames import (
    select_columns,
    create_literal_df,
    union_by_name,
    aggregate_by,
)
from plumbline.operators.joins import lookup
from plumbline.operators.ranking import add_row_numbers
from plumbline.params import AlertThresholds
from plumbline.plans import Warehouse
from plumbline.plans.metrics.equipment import NEEDS_REORDER
from plumbline.plans.metrics.finance import compare_billing_share
from plumbline.plans.metrics.portfolio import compute_job_metrics
from plumbline.plans.metrics.procurement import (
    EXCEPTION_TYPES,
    IS_DELIVERED,
    IS_ON_TIME,
)
from plumbline.plans.metrics.subcontracts import IS_DISPUTED
from plumbline.plans.terms import IS_ACTIVE, with_manager
from plumbline.session import checkpoint_dataframe, run_concurrently

# Flag severity by area; higher is more urgent.
SEVERITIES = {
    "Margin": 3,
    "Safety": 3,
    "Billing": 2,
    "Change orders": 2,
    "Receivables": 2,
    "Schedule": 2,
    "Procurement": 1,
    "RFIs": 1,
}
JOB_COLUMNS = ("project_id", "project_name", "business_unit", "project_manager")
FLAG_COLUMNS = (
    "project_id",
    "rule",
    "vendor_name",
    "area",
    "severity",
    "measure",
    "detail",
)


@dataclass(frozen=True)
class FlagRule:
    """A rule that flags rows matching `condition`. `measure` is its main metric column and `detail` its message."""

    name: str
    area: str
    measure: str
    condition: Sql
    detail: Sql

    @property
    def flag(self) -> Sql:
        """SQL expression for the flag struct, which is null when the condition is not met."""
        fields = (
            f"{quoted(self.name)} AS rule, {quoted(self.area)} AS area, {SEVERITIES[self.area]} AS severity, "
            f"double({self.measure}) AS measure, {self.detail} AS detail"
        )
        return f"if({self.condition}, struct({fields}), NULL)"


def apply_flag_rules(df: DataFrame, rules: list[FlagRule], *columns: str) -> DataFrame:
    """Return one row per input row and matching rule, in one pass. Skip rules whose measure column is missing."""
    flag_exprs = ", ".join(rule.flag for rule in rules if rule.measure in df.columns)
    return df.selectExpr(*columns, f"inline(array({flag_exprs}))").filter(
        "rule IS NOT NULL"
    )


def _build_job_rules(thresholds: AlertThresholds, cluster_days: int) -> list[FlagRule]:
    high_pending_share = compare_ratio(
        "pending_co_revenue",
        "revised_contract_value",
        ">=",
        thresholds.pending_share_of_contract,
    )
    billing_threshold = thresholds.billing_share_of_contract
    return [
        FlagRule(
            "margin",
            "Margin",
            "margin_fade_pts",
            f"margin_fade_pts >= {thresholds.margin_fade_pts}",
            sentence(
                "Bid at a margin of %s and now heading for %s, a fade of %s points or %s.",
                format_percent("bid_margin_pct", 1),
                format_percent("projected_margin_pct", 1),
                "margin_fade_pts",
                format_money("profit_lost"),
            ),
        ),
        FlagRule(
            "change_orders",
            "Change orders",
            "pending_pct_of_contract",
            f"{high_pending_share} OR oldest_pending_age_days > {thresholds.pending_age_days}",
            sentence(
                "%s awaits approval (%s of the contract, %s pending); the longest wait is %s days.",
                format_money("pending_co_revenue"),
                format_percent("pending_pct_of_contract"),
                "pending_co_count",
                "oldest_pending_age_days",
            ),
        ),
        FlagRule(
            "billing",
            "Billing",
            "over_under_pct_of_contract",
            f"{compare_billing_share('>=', billing_threshold)} OR {compare_billing_share('<=', -billing_threshold)}",
            sentence(
                "Billings run %s %s earned revenue, %s of the contract.",
                format_money("abs(over_under_billing)"),
                "if(over_under_billing > 0, 'ahead of', 'behind')",
                format_percent("abs(over_under_pct_of_contract)", 1),
            ),
        ),
        FlagRule(
            "safety",
            "Safety",
            "peak_incidents_in_window",
            "safety_cluster",
            sentence(
                f"The {cluster_days} days from %s saw %s incidents.",
                "peak_window_start",
                "peak_incidents_in_window",
            ),
        ),
        FlagRule(
            "receivables",
            "Receivables",
            "ar_overdue",
            f"ar_overdue >= {thresholds.overdue_receivables}",
            sentence(
                "The owner is late with %s, %s of it by over 90 days.",
                format_money("ar_overdue"),
                format_money("ar_over_90"),
            ),
        ),
        FlagRule(
            "schedule",
            "Schedule",
            "final_slip_days",
            f"final_slip_days > {thresholds.schedule_slip_days}",
            sentence(
                "Completion is expected %s days after the planned date.",
                "final_slip_days",
            ),
        ),
        FlagRule(
            "rfis",
            "RFIs",
            "rfis_overdue",
            f"rfis_overdue >= {thresholds.overdue_rfis}",
            sentence(
                "Answers to %s requests for information are overdue.", "rfis_overdue"
            ),
        ),
        FlagRule(
            "overdue_orders",
            "Procurement",
            "po_overdue_lines",
            f"po_overdue_lines >= {thresholds.overdue_order_lines}",
            sentence(
                "%s order lines worth %s are overdue.",
                "po_overdue_lines",
                format_money("po_overdue_amount"),
            ),
        ),
    ]


_LATE_VENDOR_RULE = FlagRule(
    "late_vendor",
    "Procurement",
    "avg_days_late",
    "true",
    sentence(
        "%s has delivered %s lines, on average %s days late.",
        "vendor_name",
        "received_lines",
        "round(avg_days_late, 1)",
    ),
)


def _is_chronically_late(thresholds: AlertThresholds) -> Sql:
    has_min_deliveries = f"delivered_lines >= {thresholds.chronic_vendor_deliveries}"
    return f"{has_min_deliveries} AND on_time_rate < {thresholds.chronic_vendor_on_time_rate}"


def find_late_vendors(wh: Warehouse, thresholds: AlertThresholds) -> DataFrame:
    """Find vendors that are late on an active job, excluding those that are chronically late overall."""
    deliveries_df = wh["metrics.po_line_status"].filter(
        f"{IS_DELIVERED} AND vendor_name IS NOT NULL"
    )
    job_vendors_df = checkpoint_dataframe(
        aggregate_by(
            deliveries_df,
            ["project_id", "vendor_name"],
            received_lines="count(*)",
            avg_days_late=safe_divide(
                "sum(days_late_delivered)", "count(days_late_delivered)"
            ),
            on_time_lines=f"count_if({IS_ON_TIME})",
        )
    )
    vendors_df = aggregate_by(
        job_vendors_df,
        "vendor_name",
        delivered_lines="sum(received_lines)",
        on_time_rate=safe_divide("sum(on_time_lines)", "sum(received_lines)"),
    )
    is_late = f"received_lines >= {thresholds.late_vendor_deliveries} AND avg_days_late >= {thresholds.late_vendor_days}"
    late_df = lookup(
        job_vendors_df.filter(is_late),
        vendors_df.filter(_is_chronically_late(thresholds)),
        "vendor_name",
        "left_anti",
    )
    active_late_df = lookup(
        late_df, wh["staging.projects"].filter(IS_ACTIVE), "project_id", "left_semi"
    )
    return active_late_df.select(
        "project_id", "vendor_name", "received_lines", "avg_days_late"
    )


def job_flags(wh: Warehouse, thresholds: AlertThresholds) -> DataFrame:
    """Return one row per flag raised on an active, budgeted job. Only metrics used by a rule are computed."""

    def build_metric_flags() -> DataFrame:
        return apply_flag_rules(
            compute_job_metrics(wh).filter(IS_ACTIVE),
            _build_job_rules(thresholds, wh.params.cluster_days),
            "project_id",
        )

    def build_vendor_flags() -> DataFrame:
        budgeted_jobs_df = wh["staging.budget_lines"].select("project_id").distinct()
        late_vendors_df = lookup(
            find_late_vendors(wh, thresholds),
            budgeted_jobs_df,
            "project_id",
            "left_semi",
        )
        return apply_flag_rules(
            late_vendors_df, [_LATE_VENDOR_RULE], "project_id", "vendor_name"
        )

    return union_by_name(
        run_concurrently(wh.spark, build_metric_flags, build_vendor_flags)
    ).select(*FLAG_COLUMNS)


def mark_flagged(wh: Warehouse, table: str, thresholds: AlertThresholds) -> DataFrame:
    """Add `is_flagged` to a per-job metrics table, true where the row's own metrics trigger any alert rule."""
    df = wh[table]
    rules = [
        rule
        for rule in _build_job_rules(thresholds, wh.params.cluster_days)
        if rule.measure in df.columns
    ]
    return select_columns(
        df,
        "*",
        is_flagged=f"({' OR '.join(['false', *(rule.condition for rule in rules)])}) IS TRUE",
    )


def rank_flagged_jobs(wh: Warehouse, flags_df: DataFrame) -> DataFrame:
    """Rank the jobs from `job_flags`, most urgent first: by max severity, then total severity, then id."""
    area_exprs = ", ".join(
        f"if(bool_or(area = '{area}'), '{area}', NULL)" for area in sorted(SEVERITIES)
    )
    totals_df = aggregate_by(
        flags_df,
        "project_id",
        flag_count="count(*)",
        max_severity="max(severity)",
        total_severity="sum(severity)",
        areas=f"concat_ws(', ', {area_exprs})",
    )
    jobs_df = (
        with_manager(wh, wh["staging.projects"])
        .select(*JOB_COLUMNS)
        .join(totals_df, "project_id")
    )
    return add_row_numbers(
        jobs_df,
        [F.desc("max_severity"), F.desc("total_severity"), "project_id"],
        "urgency_rank",
    )


def watch_items(wh: Warehouse, thresholds: AlertThresholds) -> DataFrame:
    """List chronically late suppliers and three-way match totals, plus low stock and disputed pay if available."""
    item_dfs = [
        _build_late_supplier_items(wh, thresholds),
        _build_match_exception_items(wh),
    ]
    if "metrics.inventory_status" in wh:
        item_dfs.append(_build_low_stock_items(wh))
    if "staging.subcontract_pay_apps" in wh:
        item_dfs.append(_build_disputed_pay_items(wh))
    return union_by_name(item_dfs).selectExpr(
        "item_type",
        "subject",
        "item_count",
        "on_time_rate",
        "overdue_open_lines",
        "amount",
        f"{format_money('amount')} AS amount_label",
        "detail",
    )


def _build_late_supplier_items(wh: Warehouse, thresholds: AlertThresholds) -> DataFrame:
    return select_columns(
        wh["metrics.vendor_scorecard"].filter(
            f"vendor_name IS NOT NULL AND {_is_chronically_late(thresholds)}"
        ),
        "on_time_rate",
        "overdue_open_lines",
        item_type="'Supplier'",
        subject="vendor_name",
        item_count="delivered_lines",
        amount="overdue_open_amount",
        detail=sentence(
            "%s of %s deliveries were on time, and %s lines worth %s are overdue.",
            format_percent("on_time_rate"),
            "delivered_lines",
            "overdue_open_lines",
            format_money("overdue_open_amount"),
        ),
    )


def _build_match_exception_items(wh: Warehouse) -> DataFrame:
    exception_types_df = create_literal_df(
        wh.spark, zip(EXCEPTION_TYPES), "exception_type string"
    )
    exceptions_df = wh["metrics.three_way_match_exceptions"].select(
        "exception_type", "exception_amount"
    )
    totals_df = aggregate_by(
        union_by_name([exceptions_df, exception_types_df]),
        "exception_type",
        item_count="count(exception_amount)",
        amount=sum_or_zero("exception_amount"),
    )
    return select_columns(
        totals_df,
        "item_count",
        "amount",
        item_type="'Three-way match'",
        subject="exception_type",
        detail=sentence(
            "%s order lines, with %s at stake.", "item_count", format_money("amount")
        ),
    )


def _build_low_stock_items(wh: Warehouse) -> DataFrame:
    return select_columns(
        wh["metrics.inventory_status"].filter(NEEDS_REORDER),
        item_type="'Inventory'",
        subject="concat_ws(' ', item_id, item_name)",
        item_count="1L",
        amount=to_wide_decimal("suggested_order_value"),
        detail=sentence(
            "Stock is %s against a reorder point of %s; it lasts %s days and resupply takes %s.",
            "on_hand_qty",
            "reorder_point",
            "days_of_cover",
            "lead_time_days",
        ),
    )


def _build_disputed_pay_items(wh: Warehouse) -> DataFrame:
    disputed_df = wh["staging.subcontract_pay_apps"].filter(IS_DISPUTED)
    totals_df = aggregate_by(
        disputed_df,
        ["project_id", "vendor_std"],
        item_count="count(*)",
        amount=total("gross_billed"),
    )
    return select_columns(
        totals_df,
        "item_count",
        "amount",
        item_type="'Disputed pay'",
        subject=sentence("%s on %s", "vendor_std", "project_id"),
        detail=sentence(
            "%s is disputed (applications: %s).", format_money("amount"), "item_count"
        ),
    )
