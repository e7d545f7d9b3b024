"""Streaming job implementations. Results are independent of arrival order, batch size and restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from plumbline.functions.aggregates import total, sum_or_zero
from plumbline.functions.labels import case_label
from plumbline.functions.parsing import parse_date, parse_money
from plumbline.operators.dedupe import first_values
from plumbline.operators.frames import (
    select_columns,
    with_columns,
    union_by_name,
    aggregate_by,
)
from plumbline.operators.timeseries import add_forward_totals
from plumbline.plans.metrics.procurement import IS_OVERPRICED
from plumbline.plans.terms import HOURS_WORKED, IS_RECORDABLE
from plumbline.sources.scratch import Scratch
from plumbline.streaming.feed import Feed


class CostIntake(Feed):
    """Routes each cost posting to staging or to the quarantine ledger."""

    exports = ("actual_costs",)

    def result(self) -> DataFrame:
        """Return posting counts and dollar totals by outcome ('accepted' or the reject reason) and period."""
        raw_values = "json_tuple(raw_row_json, 'period', 'amount') AS (period, amount)"
        rejects = select_columns(self.ledger(), "reject_reason", raw_values)
        outcomes = [
            select_columns(
                self.staged("actual_costs"), "period", "amount", outcome="'accepted'"
            ),
            select_columns(
                rejects,
                period=parse_date("period"),
                amount=parse_money("amount"),
                outcome="reject_reason",
            ),
        ]
        return aggregate_by(
            union_by_name(outcomes),
            ["outcome", "period"],
            postings="count(*)",
            amount=total("amount"),
        )


class WeeklyHours(Feed):
    """Maintains hours, timecard counts and exact headcount per project and week.

    An employee is counted the first time they appear in a project's week. The set of seen employees is about as large
    as the timecard data, so it is kept in a table bucketed by week instead of the state store. Each batch reads only
    the weeks that its timecards cover.
    """

    exports = ("timecards",)
    _WEEK = ["project_id", "week_ending"]
    _PERSON = [*_WEEK, "employee_id"]

    def _plan(self) -> None:
        dated_df = self._valid("timecards").filter("week_ending IS NOT NULL")
        cards = select_columns(
            dated_df, *self._PERSON, hours=HOURS_WORKED, cards="1L", worker_count="0L"
        )
        self._seen = self._table(
            "people_seen",
            self._PERSON,
            cards.select(*self._PERSON).schema,
            "week_ending",
        )
        self._hours = self._table(
            "weekly_hours",
            self._WEEK,
            self._added_up(self._WEEK, cards).schema,
            "week_ending",
        )
        self._follow("weekly_hours", cards, self._apply)

    def _added_up(self, keys: list[str], *dfs: DataFrame) -> DataFrame:
        count_exprs = {column: f"sum({column})" for column in ("cards", "worker_count")}
        return aggregate_by(
            union_by_name(dfs), keys, hours=total("hours", scale=1), **count_exprs
        )

    def _apply(self, timecards: DataFrame, batch_id: int, scratch: Scratch) -> None:
        employees = scratch.store(self._added_up(self._PERSON, timecards))
        new_employees = employees.select(*self._PERSON).join(
            self._seen.rows_for(employees), self._PERSON, "left_anti"
        )
        dfs = (
            employees,
            with_columns(new_employees, worker_count="1L"),
            self._hours.rows_for(employees),
        )
        # Merge hours first. If the job stops in between, the replayed batch skips them and only records the employees.
        self._hours.merge(self._added_up(self._WEEK, *dfs), batch_id)
        self._seen.merge(new_employees, batch_id)

    def result(self) -> DataFrame:
        return self._hours.read()


class BillingUpsert(Feed):
    """Deduplicates owner invoices and counts their copies. A later row with higher precedence replaces the old one."""

    exports = ("billings",)

    def _plan(self) -> None:
        spec = self._screenings["billings"]
        keys = spec.duplicates.keys
        columns = list(spec.columns)
        deduped_df = first_values(
            self._valid("billings"),
            keys,
            spec.precedence,
            columns,
            copies_seen="count(*)",
        )
        self.invoices = self._table("invoices", keys, deduped_df.schema)
        self._follow("invoices", deduped_df, self._apply)

    def _apply(self, updates: DataFrame, batch_id: int, scratch: Scratch) -> None:
        self.invoices.merge(scratch.store(updates), batch_id)

    def result(self) -> DataFrame:
        return self.invoices.read().select(
            "project_id",
            "invoice_no",
            "billing_id",
            "period_end",
            "gross_billed",
            "retainage_held",
            "paid_date",
            "copies_seen",
        )


class ReceiptInvoiceMatch(Feed):
    """Matches receipts and vendor invoices to order lines, regardless of arrival order.

    Streaming state holds the highest-precedence record for each document. A replacement may have a different order
    line or amount, so each batch retracts the superseded records from their line totals and adds the new ones.
    """

    exports = ("po_receipts", "ap_invoices")

    # Each document's contribution to its order line totals, by export.
    _CONTRIBUTIONS = {
        "po_receipts": {
            "receipt_count": "bigint(receipt_date IS NOT NULL)",
            "received_amount": "if(receipt_date IS NULL, NULL, received_amount)",
        },
        "ap_invoices": {"invoice_count": "1L", "invoiced_amount": "amount"},
    }
    _SUMS = {
        "receipt_count": "coalesce(sum(receipt_count), 0)",
        "received_amount": sum_or_zero("received_amount"),
        "invoice_count": "coalesce(sum(invoice_count), 0)",
        "invoiced_amount": sum_or_zero("invoiced_amount"),
    }

    def _plan(self) -> None:
        documents = union_by_name(self._copies(export) for export in self.exports)
        precedence = [
            column for column in documents.columns if column.startswith("precedence_")
        ]
        deduped_df = first_values(
            documents, "document", precedence, ["po_line_id", *self._SUMS]
        )
        self._documents = self._table("documents", "document", deduped_df.schema)
        self._lines = self._table(
            "order_lines", "po_line_id", self._by_line(deduped_df).schema
        )
        self._follow("documents", deduped_df, self._apply)

    def _copies(self, export: str) -> DataFrame:
        spec = self._screenings[export]
        return select_columns(
            self._valid(export),
            "po_line_id",
            document=f"to_json(array('{export}', {', '.join(spec.duplicates.keys)}))",
            **self._CONTRIBUTIONS[export],
            **{
                f"precedence_{index}": column
                for index, column in enumerate(spec.precedence)
            },
        )

    def _by_line(self, *contributions: DataFrame) -> DataFrame:
        return aggregate_by(union_by_name(contributions), "po_line_id", **self._SUMS)

    def _apply(self, updates: DataFrame, batch_id: int, scratch: Scratch) -> None:
        updates = scratch.store(updates)
        retractions = with_columns(
            self._documents.rows_for(updates),
            **{column: f"-{column}" for column in self._SUMS},
        )
        deltas = scratch.store(self._by_line(updates, retractions))
        # Merge lines first. If the job stops in between, the replayed batch skips them and only records the documents.
        self._lines.merge(self._by_line(deltas, self._lines.rows_for(deltas)), batch_id)
        self._documents.merge(updates, batch_id)

    def result(self) -> DataFrame:
        """Return the totals and match status of each order line with at least one counted receipt or invoice."""
        match_state = case_label(
            ("receipt_count > invoice_count", "Awaiting invoice"),
            ("receipt_count < invoice_count", "Awaiting receipt"),
            (IS_OVERPRICED, "Price exception"),
            otherwise="Matched",
        )
        return with_columns(
            self._lines.read().filter("receipt_count + invoice_count > 0"),
            match_state=match_state,
        )


class SafetyClusters(Feed):
    """Emits an alert for each window that starts on an incident date and reaches the incident threshold.

    State holds daily counts per project. Each batch recomputes the affected projects' windows from those counts, so a
    late report can bring an earlier window up to the threshold or start a new window that already meets it.
    """

    exports = ("safety_incidents",)
    _DAY = ["project_id", "window_start"]

    def _plan(self) -> None:
        dated_df = self._valid("safety_incidents").filter("incident_date IS NOT NULL")
        incidents = with_columns(dated_df, window_start="incident_date")
        daily_counts = aggregate_by(
            incidents,
            self._DAY,
            reported="count(*)",
            recordable=f"count_if({IS_RECORDABLE})",
        )
        self._days = self._table(
            "incident_days", self._DAY, daily_counts.schema, "project_id"
        )
        self._alerts = self._table(
            "cluster_alerts",
            self._DAY,
            self._clusters(self._days.read()).schema,
            "project_id",
        )
        self._follow("incident_days", daily_counts, self._apply)

    def _clusters(self, daily_df: DataFrame) -> DataFrame:
        window_days = self._wh.params.cluster_days
        min_incidents = self._wh.params.cluster_incidents
        windows = add_forward_totals(
            daily_df,
            *self._DAY,
            window_days,
            incidents="reported",
            recordables="recordable",
        )
        return windows.filter(f"incidents >= {min_incidents}").selectExpr(
            *self._DAY,
            f"date_add(window_start, {window_days - 1}) AS window_end",
            "incidents",
            "recordables",
        )

    def _apply(self, updates: DataFrame, batch_id: int, scratch: Scratch) -> None:
        updates = scratch.store(updates)
        self._days.merge(updates, batch_id)
        self._alerts.merge(
            self._clusters(self._days.rows_for(updates.select("project_id"))), batch_id
        )

    def result(self) -> DataFrame:
        return self._alerts.read()
