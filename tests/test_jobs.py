"""End-to-end tests for the batch jobs, covering exit codes and persisted state after failures."""

from __future__ import annotations

import shutil
from datetime import date
from decimal import Decimal

import pytest

from plumbline import RunParams, Warehouse
from plumbline.cli import main
from plumbline.jobs.build import build_layers
from plumbline.jobs.replay import replay, replay_costs
from plumbline.plans import queries
from plumbline.plans.rules import DATED_EXPORTS
from plumbline.plans.warehouse import DEFINITIONS, Definition
from plumbline.quality.history import CheckHistory
from plumbline.reports import publication
from plumbline.sources.layouts import CORE_EXPORTS
from tests.support import story
from tests.support.compare import assert_tables_equal, collect_by_key
from tests.support.deliveries import read_delivery, write_delivery
from tests.support.settings import configured


@pytest.fixture
def out(refreshed, tmp_path) -> str:
    """Return the path to a per-test copy of the refreshed output directory."""
    return str(shutil.copytree(refreshed[0], tmp_path / "out"))


def get_published_locations(spark, out_dir):
    return publication.get_current_publication(spark, out_dir).locations()


def power_cut(*_):
    raise OSError("made-up power cut")


def test_refresh_returns_run_summary(refreshed):
    row_count = sum(map(len, story.build_delivery().values()))
    assert refreshed[1].asDict() == {
        "as_of_date": date(2026, 9, 30),
        "raw_rows": row_count,
        "staged_rows": row_count - len(story.DEFECTS),
        "rejected_rows": len(story.DEFECTS),
        "summary_rows": 3,
        "total_cost": 645000,
        "total_billed": 750000,
        "checks_run": 101,
        "checks_failed": 0,
        "published": True,
        "exit_code": 0,
        "flagged_jobs": 2,
    }


def test_failed_quality_gate_preserves_previous_publication(
    spark, out, tmp_path, caplog
):
    exports = {export: story.clean_rows(export) for export in CORE_EXPORTS}
    exports["projects"][2]["status"] = "Done"
    locations_before = get_published_locations(spark, out)

    input_dir = write_delivery(tmp_path / "in", exports)
    assert (
        main(["refresh", "--exports", input_dir, "--out", out, "--as-of", "2026-09-30"])
        == 1
    )
    assert "STG-046 failed (1)" in caplog.text
    assert main(["publish", "--out", out]) == 1

    assert get_published_locations(spark, out) == locations_before
    assert CheckHistory(spark, out).all_runs().select("run_id").distinct().count() == 3
    rebuilt_wh = Warehouse.open(spark, out)
    assert (
        collect_by_key(rebuilt_wh["mart.dim_project"], "project_id", "status")["J3"]
        == "Done"
    )
    assert "staging.rfis" not in rebuilt_wh


def test_failed_build_logs_layer_and_leaves_warehouse_unchanged(
    spark, out, story_dir, monkeypatch, caplog
):
    build_args = [
        "build",
        "--exports",
        story_dir,
        "--out",
        out,
        "--as-of",
        "2026-06-30",
        "--through",
        "staging",
    ]
    with monkeypatch.context() as patch:
        patch.setitem(DEFINITIONS, "staging.projects", Definition(power_cut))
        assert main(build_args) == 2
    assert "staging layer failed" in caplog.text
    assert Warehouse.open(spark, out)["staging.actual_costs"].count() == 5

    assert main(build_args) == 0
    restated_wh = Warehouse.open(spark, out)
    assert restated_wh.params.as_of == date(2026, 6, 30)
    assert set(collect_by_key(restated_wh["staging.actual_costs"], "cost_id")) == {
        "C1",
        "C5",
    }


def test_failed_publish_preserves_previous_publication(spark, out):
    locations_before = get_published_locations(spark, out)
    with pytest.raises(OSError), publication.publishing(
        spark, out
    ) as pending_publication:
        pending_publication.write("dictionary.columns", spark.range(1))
        power_cut()
    assert get_published_locations(spark, out) == locations_before


def test_commands_fail_without_warehouse(spark, tmp_path):
    assert main(["check", "--out", str(tmp_path)]) == 2
    assert main(["locate", "--out", str(tmp_path)]) == 2


def test_quality_gate_errors_when_raw_table_is_missing(spark, out, caplog):
    incomplete_version = Warehouse.open(spark, out).version.successor()
    del incomplete_version.tables["raw.billings"]
    incomplete_version.commit()
    assert main(["check", "--out", out]) == 2
    assert "no raw table for billings" in caplog.text


def test_failed_table_build_is_not_retried(spark, story_dir, monkeypatch):
    attempts = []
    monkeypatch.setitem(
        DEFINITIONS,
        "staging.projects",
        Definition(lambda wh: power_cut(attempts.append(wh))),
    )
    with pytest.raises(OSError, match="power cut"):
        Warehouse.over(spark, story_dir).fetch(
            ["staging.billings", "staging.change_orders", "staging.rfis"]
        )
    assert len(attempts) == 1


def test_cli_queries_tables_by_name_and_locates_outputs(refreshed, capsys):
    query = """
        SELECT vendor_match_key(project_manager) FROM project_summary
        JOIN dim_project USING (project_id) JOIN staging_projects USING (project_id) WHERE fade_rank = 1
    """
    assert main(["sql", "--out", refreshed[0], query]) == 0
    assert "ada marsh" in capsys.readouterr().out
    assert main(["locate", "--out", refreshed[0]]) == 0
    assert f"weekly.report\t{refreshed[0]}/published/" in capsys.readouterr().out


def test_replay_matches_fresh_staging_and_is_idempotent(spark, out, story_dir):
    year_end = date(2026, 12, 31)
    changes_df = replay_costs(spark, out, year_end).filter(
        "NOT old_reason <=> new_reason"
    )
    assert collect_by_key(
        changes_df, "amount", "old_reason", "new_reason", "recovered"
    ) == {
        700: ("future_period", None, True),
        -5: ("future_period", "negative_amount_without_credit_memo", False),
    }
    first_replay_wh = Warehouse.open(spark, out)
    fresh_wh = Warehouse.over(spark, story_dir, RunParams(year_end))
    assert_tables_equal(
        first_replay_wh["staging.actual_costs"], fresh_wh["staging.actual_costs"]
    )
    rejected_costs_df = first_replay_wh["staging.reject_ledger"].filter(
        "source_table = 'actual_costs'"
    )
    assert_tables_equal(
        rejected_costs_df.drop("rejected_at"),
        fresh_wh["rejects.actual_costs"].drop("rejected_at"),
    )
    assert_tables_equal(
        *(
            wh["staging.reject_ledger"].drop("rejected_at")
            for wh in (first_replay_wh, fresh_wh)
        )
    )
    assert (
        collect_by_key(
            first_replay_wh["metrics.project_cost_progress"],
            "project_id",
            "actual_cost_to_date",
        )["J1"]
        == 500700
    )

    assert replay_costs(spark, out, year_end).filter("recovered").isEmpty()
    second_replay_wh = Warehouse.open(spark, out)
    for name in ("staging.actual_costs", "staging.reject_ledger"):
        assert_tables_equal(second_replay_wh[name], first_replay_wh[name])
    with pytest.raises(ValueError, match="already staged"):
        replay_costs(spark, out, date(2026, 9, 30))


def test_replay_revalidates_and_deduplicates_all_dated_exports(
    spark, messy_dir, tmp_path
):
    exports = read_delivery(messy_dir)
    po_line_id = (
        Warehouse.over(spark, messy_dir)["staging.purchase_orders"].first().po_line_id
    )
    invoice = {
        "invoice_no": "twice",
        "po_line_id": po_line_id,
        "vendor_name": "Acme",
        "amount": "10",
    }
    for name, invoice_date in (("Z2", "2026-06-01"), ("Z1", "2026-08-01")):
        exports["ap_invoices"].append(
            {**invoice, "invoice_id": name, "invoice_date": invoice_date}
        )
    input_dir = write_delivery(tmp_path / "in", exports)
    out_dir = str(tmp_path / "out")
    initial_wh = build_layers(
        spark, input_dir, out_dir, RunParams(date(2026, 6, 30)), "raw", "staging"
    )

    assert main(["replay", "--out", out_dir, "--as-of", "2026-09-30"]) == 0
    replayed_wh = Warehouse.open(spark, out_dir)
    fresh_wh = build_layers(spark, input_dir, None, RunParams(), "staging")
    for name in (
        *(f"staging.{export}" for export in DATED_EXPORTS),
        "staging.reject_ledger",
        "metrics.ap_open_items",
    ):
        assert replayed_wh[name].count() != initial_wh[name].count()
        assert_tables_equal(
            replayed_wh[name].drop("rejected_at"), fresh_wh[name].drop("rejected_at")
        )
    duplicates_df = replayed_wh["staging.reject_ledger"].filter(
        "source_key IN ('Z1', 'Z2')"
    )
    assert collect_by_key(duplicates_df, "source_key", "reject_reason") == {
        "Z2": "duplicate_vendor_invoice"
    }


def test_replay_fails_when_raw_table_is_missing(spark, out):
    incomplete_version = Warehouse.open(spark, out).version.successor()
    del incomplete_version.tables["raw.ap_invoices"]
    incomplete_version.commit()
    with pytest.raises(ValueError, match="cannot judge ap_invoices again"):
        replay(spark, out, date(2026, 12, 31))
    assert Warehouse.open(spark, out).params.as_of == date(2026, 9, 30)


def test_writing_one_table_preserves_other_tables(spark, story_dir, tmp_path):
    for write_table in (
        queries.stage_timecards,
        queries.stage_billings,
        queries.vendor_map,
    ):
        write_table(spark, story_dir, str(tmp_path))
    stored_wh = Warehouse.open(spark, str(tmp_path))
    fresh_wh = Warehouse.over(spark, story_dir)
    for name in (
        "staging.timecards",
        "rejects.timecards",
        "staging.billings",
        "staging.vendor_map",
    ):
        assert_tables_equal(
            stored_wh[name].drop("rejected_at"), fresh_wh[name].drop("rejected_at")
        )


def test_replacing_table_invalidates_only_downstream_tables(
    spark, out, built, tmp_path
):
    queries.stage_timecards(
        spark,
        write_delivery(tmp_path / "in", story.build_delivery() | {"timecards": []}),
        out,
    )
    updated_wh = Warehouse.open(spark, out)
    invalidated = built.version.tables.keys() - updated_wh.version.tables.keys()
    assert {
        "mart.fact_hours",
        "metrics.project_summary",
        "staging.reject_ledger",
        "ops.staging_audit",
    } <= invalidated
    assert invalidated.isdisjoint(
        {"staging.billings", "mart.fact_cost", "metrics.project_wip", "raw.projects"}
    )
    assert updated_wh["mart.fact_hours"].isEmpty()


def test_republish_applies_new_thresholds_and_omits_stale_role_outputs(spark, out):
    assert any(
        name.startswith("roles.") for name in get_published_locations(spark, out)
    )
    assert main(["publish", "--out", out, "--overdue-receivables", "540001"]) == 0
    assert not any(
        name.startswith("roles.") for name in get_published_locations(spark, out)
    )
    rules = {
        flag.rule
        for flag in publication.get_current_publication(spark, out)
        .read("weekly.job_flags")
        .collect()
    }
    assert "margin" in rules and "receivables" not in rules


def test_build_uses_cli_parameters(spark, story_dir, tmp_path):
    options = [
        "--through",
        "raw",
        "--as-of",
        "2026-09-30",
        "--cluster-days",
        "30",
        "--billing-threshold",
        "0.1",
    ]
    assert (
        main(["build", "--exports", story_dir, "--out", str(tmp_path), *options]) == 0
    )
    assert Warehouse.open(spark, str(tmp_path)).params == RunParams(
        cluster_days=30, billing_threshold=Decimal("0.1")
    )


def test_large_sql_result_is_not_truncated(spark, refreshed, tmp_path, capsys):
    sql_args = ["sql", "--out", refreshed[0], "SELECT id FROM range(1000) ORDER BY id"]
    assert main(sql_args) == 0
    assert capsys.readouterr().out.split() == ["id", *map(str, range(1000))]
    assert main([*sql_args, "--to", str(tmp_path / "answer"), "--format", "csv"]) == 0
    assert spark.read.csv(str(tmp_path / "answer"), header=True).count() == 1000


def test_external_session_gets_build_defaults_and_keeps_explicit_config(
    spark, tmp_path
):
    max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    hash_join_threshold_key = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
    with configured(spark, {max_writers_key: "0", hash_join_threshold_key: "1m"}):
        spark.conf.unset(max_writers_key)
        Warehouse(spark).storing("staging.*", out_dir=str(tmp_path))
        assert (
            spark.conf.get(max_writers_key),
            spark.conf.get(hash_join_threshold_key),
        ) == ("2", "1m")


def test_staging_write_increases_writer_limit_to_avoid_sort_fallback(
    spark, story_dir, tmp_path
):
    max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    with configured(spark, {max_writers_key: "2"}):
        wh = Warehouse.over(spark, story_dir).storing(
            "staging.rfis", "rejects.rfis", out_dir=str(tmp_path)
        )
        wh.fetch(["staging.rfis"])
        assert spark.conf.get(max_writers_key) == "3"
