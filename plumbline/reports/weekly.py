"""Write the weekly report as tables and as a Markdown document.

The document grows with the number of jobs, so it is built as a DataFrame of lines and written by the
executors. Concatenating the part files in filename order gives the full report.
"""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from plumbline.functions import Sql
from plumbline.functions.labels import format_money, format_percent, quoted, sentence
from plumbline.operators.frames import (
    create_literal_df,
    combine_single_rows,
    union_by_name,
    aggregate_by,
)
from plumbline.operators.joins import lookup
from plumbline.operators.ranking import add_row_numbers
from plumbline.params import AlertThresholds
from plumbline.plans import Warehouse
from plumbline.reports import alerts
from plumbline.sources.versions import Version

# Header lines for each section, in document order.
_SECTIONS = {
    "Summary": ("# Jobs that need attention this week", ""),
    "Ranking": (
        "",
        "## Most urgent first",
        "",
        "| Rank | Job | Unit | Manager | Areas |",
        "|--:|---|---|---|---|",
    ),
    "Flags": ("", "## Why each job is flagged"),
    "Watch items": ("", "## Across the portfolio", ""),
    "Thresholds": (
        "",
        "## Thresholds in force",
        "",
        "| Threshold | Value |",
        "|---|--:|",
    ),
}


def write_alerts(
    wh: Warehouse, publication: Version, thresholds: AlertThresholds
) -> DataFrame:
    """Write the weekly flags, the thresholds used and the ranked jobs, and return the ranked jobs."""
    flags = publication.write("weekly.job_flags", alerts.job_flags(wh, thresholds))
    publication.write("weekly.thresholds", _build_thresholds_table(wh, thresholds))
    return publication.write("weekly.flagged_jobs", alerts.rank_flagged_jobs(wh, flags))


def write_document(
    wh: Warehouse,
    publication: Version,
    thresholds: AlertThresholds,
    check_results: DataFrame,
) -> DataFrame:
    """Write the watch items and the Markdown report for the alerts in `publication`, and return the report lines."""
    jobs = publication.read("weekly.flagged_jobs")
    flags = lookup(
        publication.read("weekly.job_flags"),
        jobs.select("project_id", "urgency_rank"),
        "project_id",
    )
    watch_items = publication.write(
        "weekly.watch_items", alerts.watch_items(wh, thresholds)
    )
    job_label = _escape_markdown("concat_ws(' ', project_id, project_name)")
    table_row = sentence(
        "| %s | %s | %s | %s | %s |",
        "urgency_rank",
        job_label,
        _escape_markdown("business_unit"),
        _escape_markdown("project_manager"),
        "areas",
    )
    flag_line = sentence("- **%s.** %s", "area", _escape_markdown("detail"))
    watch_line = sentence(
        "- **%s: %s.** %s", "item_type", _escape_markdown("subject"), "detail"
    )
    on_time_sort_key = "1e9 * coalesce(on_time_rate, 2)"
    section_dfs = [
        _build_section_headers(wh.spark),
        _build_summary_lines(wh, jobs, check_results),
        _lines(jobs, "Ranking", table_row, item="urgency_rank"),
        _lines(
            jobs,
            "Flags",
            "''",
            f"concat('### ', urgency_rank, '. ', {job_label})",
            "''",
            item="urgency_rank",
        ),
        _lines(flags, "Flags", flag_line, item="urgency_rank", step="-severity"),
        _lines(watch_items, "Watch items", watch_line, step=on_time_sort_key),
        _lines(
            publication.read("weekly.thresholds"),
            "Thresholds",
            sentence("| %s | %s |", "threshold", "value"),
        ),
    ]
    report_df = add_row_numbers(
        union_by_name(section_dfs),
        ["section_no", "item", "step", "position", "line"],
        "line_no",
    )
    report_df.select("line").write.text(publication.new_output("weekly.report"))
    return report_df.select("line_no", "section", "line")


def _build_thresholds_table(wh: Warehouse, thresholds: AlertThresholds) -> DataFrame:
    cluster_thresholds = {
        "cluster_incidents": wh.params.cluster_incidents,
        "cluster_days": wh.params.cluster_days,
    }
    rows = (
        (name, str(value))
        for name, value in (asdict(thresholds) | cluster_thresholds).items()
    )
    return create_literal_df(wh.spark, rows, "threshold string, value string")


def _escape_markdown(text: Sql) -> Sql:
    """Collapse whitespace and escape special characters for use in a single Markdown line or table cell."""
    return (
        rf"regexp_replace(regexp_replace({text}, r'\s+', ' '), r'[\\|*_`<\[]', r'\\$0')"
    )


def _lines(
    df: DataFrame, section: str, *line_exprs: Sql, item: Sql = "1", step: Sql = "NULL"
) -> DataFrame:
    """Explode each row into report lines. The sort keys within a section are `item`, then `step` (nulls first)."""
    return df.selectExpr(
        f"{list(_SECTIONS).index(section)} AS section_no",
        f"{quoted(section)} AS section",
        f"bigint({item}) AS item",
        f"int({step}) AS step",
        f"posexplode(array({', '.join(line_exprs)})) AS (position, line)",
    )


def _build_section_headers(spark: SparkSession) -> DataFrame:
    rows = [
        (section_no, section, 0, position, line)
        for section_no, (section, lines) in enumerate(_SECTIONS.items())
        for position, line in enumerate(lines)
    ]
    return create_literal_df(
        spark,
        rows,
        "section_no int, section string, item bigint, position int, line string",
    )


def _build_summary_lines(
    wh: Warehouse, flagged_jobs: DataFrame, check_results: DataFrame
) -> DataFrame:
    status_aggs = {
        f"checks_{name}": f"count_if(status = '{name.upper()}')"
        for name in ("pass", "fail", "warn", "info")
    }
    summary_df = combine_single_rows(
        wh["metrics.portfolio_kpis"],
        wh["metrics.operations_kpis"].select(
            "ar_overdue", "ar_over_90", "overdue_po_lines"
        ),
        aggregate_by(flagged_jobs, flagged="count(*)"),
        aggregate_by(check_results, **status_aggs),
    )
    return _lines(
        summary_df,
        "Summary",
        sentence("Figures as of %s, generated on %s.", "as_of_date", f"date({wh.now})"),
        "''",
        sentence("- Flagged: %s of %s active jobs.", "flagged", "active_jobs"),
        sentence(
            "- Margin: bid at %s and heading for %s; the three worst jobs carry %s of the fade.",
            format_percent("portfolio_bid_margin", 1),
            format_percent("portfolio_projected_margin", 1),
            format_percent("top3_share_of_fade"),
        ),
        sentence(
            "- Work ahead: %s under contract, and open deals worth %s by their odds.",
            format_money("total_backlog"),
            format_money("weighted_open_amount"),
        ),
        sentence(
            "- Overdue: %s from owners (%s by over 90 days), and %s order lines from suppliers.",
            format_money("ar_overdue"),
            format_money("ar_over_90"),
            "overdue_po_lines",
        ),
        sentence(
            "- Quality checks: %s passed, %s failed, %s warned, %s for information.",
            *status_aggs,
        ),
    )
