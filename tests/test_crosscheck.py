"""Compare each query with its DuckDB reference SQL on a dataset containing dirty records."""

from __future__ import annotations

import inspect
from datetime import date

import pytest

from plumbline.analysis import queries as analysis
from plumbline.crosscheck import build_query
from plumbline.jobs import build, gate, refresh, replay
from plumbline.plans import queries as plans
from plumbline.plans.rules import VALIDATED_EXPORTS
from plumbline.quality import queries as quality
from plumbline.reports import queries as reports
from plumbline.sources.layouts import CORE_EXPORTS
from plumbline.streaming import queries as streaming
from tests.support.compare import assert_tables_equal, run_sql, collect_table


def _get_public_queries(module):
    functions = inspect.getmembers(module, inspect.isfunction)
    return [
        query
        for name, query in functions
        if query.__module__ == module.__name__ and not name.startswith("_")
    ]


QUERIES_WITH_SAME_NAME_SQL = [
    *_get_public_queries(quality),
    *_get_public_queries(plans),
    analysis.vendor_alias_groups,
    replay.replay_rejected_costs,
    reports.job_vendor_lateness,
    reports.weekly_flagged_jobs,
    reports.weekly_watch_items,
    reports.role_scoped_projects,
    reports.role_scoped_kpis,
    reports.role_scoped_aging,
    reports.role_scoped_vendors,
]
SQL_BY_QUERY = {
    refresh.full_refresh: ("refresh_summary",),
    build.restate_previous_quarter: ("job_status", date(2026, 6, 30)),
    gate.run_quality_checks: ("check_summary",),
    build.build_marts: ("mart_audit",),
    build.build_staging: ("staging_audit",),
    streaming.stream_cost_intake: ("cost_outcomes",),
    streaming.stream_weekly_hours: ("weekly_hours",),
    streaming.stream_billing_upsert: ("billing_copies",),
    streaming.stream_receipt_invoice_match: ("line_match_states",),
    streaming.stream_safety_clusters: ("incident_clusters",),
    **{query: (query.__name__,) for query in QUERIES_WITH_SAME_NAME_SQL},
}


def test_job_flags_match_reference_sql_and_have_messages(spark, messy_dir):
    columns, rows = collect_table(reports.weekly_job_flags(spark, messy_dir))
    assert_tables_equal(
        (columns[:-1], [row[:-1] for row in rows]),
        run_sql(build_query("job_flag_figures"), messy_dir),
    )
    assert rows and all(row[-1] for row in rows)


def test_extract_shapes_match_reference_sql(spark, messy_dir):
    def get_result_shape(sql):
        columns, rows = run_sql(sql, messy_dir)
        return len(rows), len(columns)

    leads_sql = f"{build_query('dim_employee')} where role = 'Business Unit Lead'"
    sql_overrides = {
        "build_staging": build_query("staging_audit"),
        "people": f"select distinct business_unit, project_manager from ({build_query('project_summary')})",
        "bu_leads": f"select business_unit, full_name from ({leads_sql})",
    }
    extracts = reports.export_dashboard_data(spark, messy_dir).collect()
    assert len(extracts) == 21
    for name, *actual_shape in extracts:
        assert tuple(actual_shape) == get_result_shape(
            sql_overrides.get(name) or build_query(name)
        ), name


def test_data_dictionary_matches_reference_columns_and_row_counts(spark, messy_dir):
    sql_by_table = {("raw", export): f"from {export}" for export in CORE_EXPORTS}
    sql_by_table |= {
        ("staging", name): build_query(f"stage_{name}")
        for name in CORE_EXPORTS
        if name in VALIDATED_EXPORTS
    }
    expected = set()
    for table, sql in sql_by_table.items():
        columns, rows = run_sql(sql, messy_dir)
        expected |= {
            (*table, column, position, len(rows))
            for position, column in enumerate(columns, start=1)
        }
    dictionary_df = reports.data_dictionary(spark, messy_dir).drop(
        "data_type", "meaning_kind", "meaning"
    )
    assert sorted(map(tuple, dictionary_df.collect())) == sorted(expected)
