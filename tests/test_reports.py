"""Test the reports published by a refresh and their role-based access control."""

from __future__ import annotations

import gzip
import json
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from plumbline import AlertThresholds
from plumbline.reports import access, alerts, dashboard
from plumbline.reports.dashboard import SORT_ORDERS
from plumbline.reports.glossary import GLOSSARY
from plumbline.reports.publication import get_current_publication, publishing
from tests.support.compare import assert_tables_equal, collect_by_key
from tests.support.story import SLATE, TARDY


@pytest.fixture(scope="module")
def publication(spark, refreshed):
    return get_current_publication(spark, refreshed[0])


def read_output_lines(folder) -> list[str]:
    return [
        line
        for part in sorted(Path(folder).glob("part-*"))
        for line in part.read_text("utf-8").splitlines()
    ]


def test_every_alert_rule_fires_at_its_threshold(publication):
    flags_df = publication.read("weekly.job_flags")
    assert collect_by_key(flags_df.filter("project_id = 'J1'"), "rule", "measure") == {
        "margin": 15.24,
        "change_orders": 0.1,
        "billing": pytest.approx(1 / 14),
        "safety": 5,
        "receivables": 540000,
        "schedule": 31,
        "rfis": 3,
        "overdue_orders": 2,
        "late_vendor": 15,
    }
    ranked_jobs = collect_by_key(
        publication.read("weekly.flagged_jobs"),
        "project_id",
        "urgency_rank",
        "total_severity",
        "areas",
    )
    assert ranked_jobs == {
        "J1": (
            1,
            17,
            "Billing, Change orders, Margin, Procurement, RFIs, Receivables, Safety, Schedule",
        ),
        "J2": (2, 2, "Billing"),
    }


def test_alert_thresholds_are_configurable(built):
    lenient_thresholds = AlertThresholds(
        margin_fade_pts=Decimal("15.25"),
        pending_share_of_contract=Decimal("0.11"),
        overdue_receivables=540001,
        billing_share_of_contract=Decimal("0.08"),
        schedule_slip_days=31,
        overdue_rfis=4,
        overdue_order_lines=3,
        late_vendor_days=16,
    )
    assert collect_by_key(
        alerts.job_flags(built, lenient_thresholds), "project_id", "rule"
    ) == {"J1": "safety", "J2": "billing"}
    marked_df = alerts.mark_flagged(built, "metrics.rfi_by_project", AlertThresholds())
    assert collect_by_key(marked_df, "project_id", "is_flagged") == {
        "J1": True,
        "J2": False,
    }


def test_watch_items(publication):
    assert collect_by_key(
        publication.read("weekly.watch_items"), "subject", "item_count", "amount_label"
    ) == {
        TARDY: (10, "$0"),
        "Received, not invoiced": (1, "$1K"),
        "Invoiced, not received": (1, "$7K"),
        "Invoice above received value (>5%)": (1, "$50"),
        "W1 Mesh": (1, "$1K"),
        f"{SLATE} on J1": (1, "$2K"),
    }


def test_weekly_report_content_and_section_order(publication):
    lines = read_output_lines(publication.output("weekly.report"))
    assert [line for line in lines if line.startswith("#")] == [
        "# Jobs that need attention this week",
        "## Most urgent first",
        "## Why each job is flagged",
        "### 1. J1 Quay Hall",
        "### 2. J2 Press Line",
        "## Across the portfolio",
        "## Thresholds in force",
    ]
    assert lines[2].startswith("Figures as of 2026-09-30, generated on 2")
    assert "- Flagged: 2 of 2 active jobs." in lines
    assert "| 2 | J2 Press Line | Manufacturing | Bo Šimek | Billing |" in lines
    assert lines[lines.index("### 1. J1 Quay Hall") + 2] == (
        "- **Margin.** Bid at a margin of 20.0% and now heading for 4.8%, a fade of 15.24 points or $160K."
    )
    assert lines[lines.index("### 2. J2 Press Line") + 2].startswith(
        "- **Billing.** Billings run $17K behind"
    )
    assert "| overdue_receivables | 500000 |" in lines
    assert not any("n/a" in line or "null" in line for line in lines)


@pytest.mark.parametrize(
    "table", [name for name in SORT_ORDERS if name.startswith("metrics.")]
)
def test_extracts_match_source_tables(built, publication, table):
    def to_expected_value(value):
        if isinstance(value, float | Decimal):
            return pytest.approx(float(value), abs=1e-6)
        return value.isoformat() if isinstance(value, date) else value

    records = [
        json.loads(line)
        for line in read_output_lines(
            f"{publication.output('dashboard')}/{table.partition('.')[2]}"
        )
    ]
    rows = built[table].collect()
    assert len(records) == len(rows) > 0
    for row in rows:
        assert {
            column: to_expected_value(value) for column, value in row.asDict().items()
        } in records


def test_dashboard_includes_metadata_and_checks_but_no_confidential_data(publication):
    folder = Path(publication.output("dashboard"))
    assert (
        json.loads(read_output_lines(folder / "meta")[0])["as_of_date"] == "2026-09-30"
    )
    assert len(read_output_lines(folder / "check_results")) == 101
    assert read_output_lines(folder / "bu_leads") == [
        '{"business_unit":"Building","full_name":"Cy Lund"}'
    ]
    all_output = "".join(
        line for extract in folder.iterdir() for line in read_output_lines(extract)
    )
    assert "example.invalid" not in all_output and "hourly_rate" not in all_output


def test_large_extracts_are_compressed_with_identical_content(
    spark, built, publication, tmp_path, monkeypatch
):
    tables = ("metrics.po_line_status", "metrics.bu_leads")
    monkeypatch.setattr(
        dashboard, "SORT_ORDERS", {table: SORT_ORDERS[table] for table in tables}
    )
    monkeypatch.setattr(dashboard, "MAX_PLAIN_VALUES", 100)
    with publishing(spark, str(tmp_path)) as compressed_publication:
        dashboard.write_dashboard(
            built, compressed_publication, spark.range(0).toDF("check_id")
        )
    folder = Path(compressed_publication.output("dashboard"))
    baseline_folder = Path(publication.output("dashboard"))
    gzip_bytes = b"".join(
        part.read_bytes()
        for part in sorted(folder.glob("po_line_status/part-*.json.gz"))
    )
    assert gzip.decompress(gzip_bytes).decode().splitlines() == read_output_lines(
        baseline_folder / "po_line_status"
    )
    assert read_output_lines(folder / "bu_leads") == read_output_lines(
        baseline_folder / "bu_leads"
    )


def test_data_dictionary_covers_every_layer(built, publication):
    columns = publication.read("dictionary.columns").collect()
    entries = {
        (f"{entry.layer}.{entry.table_name}", entry.column_name): entry
        for entry in columns
    }
    table_names = built.names("raw.*", "staging.*", "mart.*", "metrics.*", "ops.*")
    assert set(entries) == {
        (name, column) for name in table_names for column in built[name].columns
    }
    assert entries["mart.fact_cost", "actual_cost"][3:7] == (
        5,
        "decimal(18,2)",
        5,
        "dollars",
    )
    kinds = [
        entries["staging.billings", name].meaning_kind
        for name in ("status", "paid_date", "invoice_no")
    ]
    assert kinds == ["override", "date", None]
    assert all(
        (entry.meaning is None) == (entry.meaning_kind is None)
        for entry in entries.values()
    )
    tables = publication.read("dictionary.tables").collect()
    assert len(tables) == len(table_names) and all(table.purpose for table in tables)
    assert ("mart", "fact_cost", 5, 9, "One row per clean cost posting.") in map(
        tuple, tables
    )


def test_every_metric_column_is_documented(publication):
    entries = (
        publication.read("dictionary.columns")
        .filter("layer NOT IN ('raw', 'staging')")
        .collect()
    )
    assert {
        entry.column_name
        for entry in entries
        if entry.layer == "metrics" and not entry.meaning
    } == set()
    assert {
        entry.column_name
        for entry in entries
        if entry.meaning_kind == "date" != entry.data_type
    } == set()
    assert GLOSSARY.keys() <= {entry.column_name for entry in entries}


def test_manager_partition_contains_only_assigned_jobs(spark, publication):
    folders = [
        path
        for name, path in publication.locations().items()
        if name.startswith("roles.project_manager.")
    ]
    assert len(folders) == 1 + len(access.DETAIL_TABLES) + len(access.FIGURE_TABLES)
    for manager, jobs in {"E1": {"J1", "J3"}, "E2": {"J2"}}.items():
        scope_paths = [
            str(path)
            for folder in folders
            if (path := Path(folder, f"scope={manager}")).exists()
        ]
        assert {
            row.project_id
            for row in spark.read.schema("project_id string")
            .parquet(*scope_paths)
            .collect()
        } == jobs


def test_metrics_computed_for_all_scopes_match_single_scope_view(built):
    metric_builders = {
        "metrics.aging_summary": access.scoped_aging,
        "metrics.vendor_scorecard": access.scoped_vendors,
    }
    for table, build_metrics in metric_builders.items():
        scoped_df = (
            build_metrics(built)
            .filter("role = 'Project Manager' AND scope_id = 'E1'")
            .drop("role", "scope_id")
        )
        assert not scoped_df.isEmpty()
        assert_tables_equal(
            scoped_df,
            access.read_as_role(built, access.PROJECT_MANAGER, "E1", table).select(
                *scoped_df.columns
            ),
        )


def test_role_folders_contain_only_authorized_data(publication):
    def get_role_columns(role):
        table_names = [
            name for name in publication.tables if name.startswith(f"roles.{role}.")
        ]
        return {
            column for name in table_names for column in publication.read(name).columns
        }

    sensitive_columns = {
        "incidents",
        "incident_id",
        "opportunity_id",
        "longest_vendor_terms_days",
        "invoice_date",
    }
    assert get_role_columns("executive") >= sensitive_columns
    assert sensitive_columns - get_role_columns("finance") == {
        "incidents",
        "incident_id",
    }
    assert sensitive_columns - get_role_columns("business_unit_lead") == {
        "longest_vendor_terms_days",
        "invoice_date",
    }
    assert sensitive_columns & get_role_columns("project_manager") == {
        "incidents",
        "incident_id",
    }
    scope_by_cost_id = collect_by_key(
        publication.read("roles.project_manager.actual_costs"), "cost_id", "scope_id"
    )
    assert scope_by_cost_id == {
        "C1": "E1",
        "C2": "E1",
        "C3": "E1",
        "C4": "E2",
        "C5": "E1",
    }


def test_read_as_role_filters_rows_and_columns(built):
    def get_visible_keys(role, scope_id, table, key):
        return set(
            collect_by_key(access.read_as_role(built, role, scope_id, table), key)
        )

    assert get_visible_keys(
        access.PROJECT_MANAGER, "E1", "metrics.project_summary", "project_id"
    ) == {"J1", "J3"}
    assert get_visible_keys(
        access.UNIT_LEAD, "Manufacturing", "staging.opportunities", "opportunity_id"
    ) == {"D2"}
    assert get_visible_keys(
        access.PROJECT_MANAGER, "E2", "metrics.inventory_status", "item_id"
    ) == {"W1", "W2", "W3"}
    assert (
        get_visible_keys(
            access.UNIT_LEAD, "Building", "metrics.inventory_status", "item_id"
        )
        == set()
    )
    assert (
        "trir_12m"
        not in access.read_as_role(
            built, access.FINANCE, "ALL", "metrics.project_summary"
        ).columns
    )
    assert (
        "email"
        not in access.read_as_role(
            built, access.EXECUTIVE, "ALL", "staging.employees"
        ).columns
    )


def test_company_wide_metrics_are_recomputed_per_scope(built):
    def read_as_manager(table):
        return access.read_as_role(
            built, access.PROJECT_MANAGER, "E2", f"metrics.{table}"
        )

    kpis = read_as_manager("portfolio_kpis").first()
    assert (kpis.active_jobs, kpis.portfolio_projected_margin, kpis.trir_all) == (
        1,
        0.25,
        0,
    )
    assert (kpis.backlog_awarded, kpis.open_amount, kpis.win_rate) == (None, None, None)
    assert collect_by_key(
        read_as_manager("vendor_scorecard"), "vendor_name", "on_time_rate"
    ) == {TARDY: 0.4}
    assert collect_by_key(
        read_as_manager("equipment_by_unit"), "equipment_id", "utilization"
    ) == {"Q1": 1}
    assert read_as_manager("aging_summary").isEmpty()
    backlog_df = access.read_as_role(
        built, access.UNIT_LEAD, "Building", "metrics.backlog"
    )
    assert collect_by_key(backlog_df, "reference_id", "backlog_amount") == {
        "J1": 525000,
        "D3": 300000,
    }


@pytest.mark.parametrize(
    ("role", "table"),
    [
        (access.FINANCE, "metrics.safety_by_cause"),
        (access.PROJECT_MANAGER, "staging.opportunities"),
        (access.UNIT_LEAD, "staging.vendors"),
        (access.EXECUTIVE, "staging.reject_ledger"),
        (access.EXECUTIVE, "raw.employees"),
    ],
)
def test_restricted_tables_raise_permission_error(built, role, table):
    with pytest.raises(PermissionError):
        access.get_scoped_table(built, role, table)
    with pytest.raises(PermissionError):
        access.read_as_role(built, role, "anyone", table)
