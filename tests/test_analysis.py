"""Test approximate aggregates against exact results, and predictions against holdout labels."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from plumbline import Warehouse
from plumbline.analysis import predictions, queries, sketches
from plumbline.analysis.odds import ConvergenceError, OddsModel
from plumbline.crosscheck import build_query
from plumbline.operators.frames import with_columns, create_literal_df
from tests.support.compare import assert_tables_equal, collect_by_key, run_sql

CUT_OFF = date(2026, 4, 1)


def query_records(query_name, exports_dir):
    columns, rows = run_sql(build_query(query_name), exports_dir)
    return [dict(zip(columns, row, strict=True)) for row in rows]


def area_under_curve(scores, labels):
    scores = np.array(scores)
    labels = np.array(labels)
    assert min(labels.sum(), (~labels).sum()) >= 25
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def fit_rate_baseline(training_pairs, levels):
    """Score each level by its positive rate in the (level, label) pairs, using the overall rate for unseen levels."""
    labels_by_level = defaultdict(list)
    for level, label in training_pairs:
        labels_by_level[level].append(label)
    return [
        np.mean(labels_by_level.get(level) or [label for _, label in training_pairs])
        for level in levels
    ]


def test_approx_workforce_is_exact_at_low_cardinality(spark, messy_dir):
    assert_tables_equal(
        queries.approx_workforce(spark, messy_dir),
        run_sql(build_query("exact_workforce"), messy_dir),
    )


def test_large_workforce_estimates_are_within_tolerance_and_ignore_order_and_duplicates(
    spark,
):
    timecards_df = spark.range(0, 150_000, 1, 4).selectExpr(
        "'J1' AS project_id",
        "string(id) AS employee_id",
        "DATE'2026-01-03' + int(id % 50) AS week_ending",
        "0.0 AS regular_hours",
        "0.0 AS overtime_hours",
    )
    projects_df = create_literal_df(
        spark, [("J1", None)], "project_id string, business_unit string"
    )
    baseline_df, shuffled_df = (
        sketches.workforce(
            Warehouse(
                spark, given={"staging.timecards": df, "staging.projects": projects_df}
            )
        )
        for df in (
            timecards_df,
            timecards_df.union(timecards_df).repartition(3, "week_ending"),
        )
    )
    assert_tables_equal(baseline_df, shuffled_df)
    estimates = {
        row.year_month or row.level: row.workers for row in baseline_df.collect()
    }
    exact_counts = {
        "company": 150_000,
        "unit": 150_000,
        "2026-01": 87_000,
        "2026-02": 63_000,
    }
    assert estimates == pytest.approx(exact_counts, rel=0.05)


def test_lateness_quantiles_are_within_rank_error(spark, messy_dir):
    days_late_by_vendor = defaultdict(list)
    for line in query_records("po_line_status", messy_dir):
        if line["days_late_delivered"] is not None:
            days_late_by_vendor[line["vendor_name"]].append(line["days_late_delivered"])
    actual = collect_by_key(
        queries.approx_delivery_lateness(spark, messy_dir), "vendor_name"
    )
    assert set(actual) == set(days_late_by_vendor)
    for vendor, days in days_late_by_vendor.items():
        row, n = actual[vendor], len(days)
        assert (row.delivered_lines, row.max_days_late) == (n, max(days))
        for q, estimate in ((0.5, row.p50_days_late), (0.9, row.p90_days_late)):
            assert (
                estimate
                in sorted(days)[
                    max(math.floor((q - 0.01) * n) - 1, 0) : math.ceil((q + 0.01) * n)
                ]
            )


@pytest.mark.parametrize(("size", "slack"), [("sf0.01", 0.1), ("sf0.1", 0.03)])
def test_win_probability_holdout_auc_is_comparable_to_baseline(
    spark, samples, size, slack
):
    deals = query_records("stage_opportunities", samples / size)
    closed_deals = {
        deal["opportunity_id"]: deal
        for deal in deals
        if deal["stage"] in ("Won", "Lost")
    }
    training_deals = [
        deal
        for deal in closed_deals.values()
        if deal["closed_date"] and deal["closed_date"] < CUT_OFF
    ]
    scored_rows = queries.win_probability_model(spark, str(samples / size)).collect()
    assert len(scored_rows) == len(deals) - len(training_deals)

    holdout_rows = [row for row in scored_rows if row.is_holdout]
    labels = [row.stage == "Won" for row in holdout_rows]
    baseline_scores = fit_rate_baseline(
        [(deal["lead_source"], deal["stage"] == "Won") for deal in training_deals],
        [closed_deals[row.opportunity_id]["lead_source"] for row in holdout_rows],
    )
    assert (
        area_under_curve([row.win_probability for row in holdout_rows], labels)
        >= area_under_curve(baseline_scores, labels) - slack
    )


def test_late_delivery_holdout_auc_is_comparable_to_baseline(spark, samples):
    statuses = query_records("po_line_status", samples / "sf0.01")
    lines = {line["po_line_id"]: line for line in statuses if line["promised_date"]}
    delivered_lines = [
        line for line in lines.values() if line["days_late_delivered"] is not None
    ]
    training_lines = [
        line for line in delivered_lines if line["received_date"] < CUT_OFF
    ]
    holdout_lines = [
        line for line in delivered_lines if line["received_date"] >= CUT_OFF
    ]
    scores = collect_by_key(
        queries.late_delivery_model(spark, str(samples / "sf0.01")), "po_line_id"
    )
    assert {line_id for line_id, row in scores.items() if row.is_holdout} == {
        line["po_line_id"] for line in holdout_lines
    }
    assert {line_id for line_id, row in scores.items() if not row.is_holdout} == {
        line_id for line_id in lines if lines[line_id]["is_open"]
    }

    labels = [line["days_late_delivered"] > 0 for line in holdout_lines]
    baseline_scores = fit_rate_baseline(
        [
            (line["vendor_name"], line["days_late_delivered"] > 0)
            for line in training_lines
        ],
        [line["vendor_name"] for line in holdout_lines],
    )
    model_scores = [
        scores[line["po_line_id"]].late_probability for line in holdout_lines
    ]
    assert (
        area_under_curve(model_scores, labels)
        >= area_under_curve(baseline_scores, labels) - 0.03
    )


def test_holdout_outcomes_do_not_leak_into_scores(spark, samples):
    wh = Warehouse.over(spark, str(samples / "sf0.01"))
    flipped_stage_expr = f"if(closed_date >= DATE'{CUT_OFF}', decode(stage, 'Won', 'Lost', 'Lost', 'Won', stage), stage)"
    modified_wh = wh.with_tables(
        {
            "staging.opportunities": with_columns(
                wh["staging.opportunities"], stage=flipped_stage_expr
            )
        }
    )
    assert_tables_equal(
        *(
            predictions.win_probabilities(warehouse).drop("stage")
            for warehouse in (wh, modified_wh)
        )
    )


def test_holdout_deliveries_do_not_leak_into_scores(spark, samples):
    wh = Warehouse.over(spark, str(samples / "sf0.01")).storing(
        "staging.purchase_orders"
    )
    delayed_date_expr = f"if(received_date >= DATE'{CUT_OFF}', date_add(received_date, 400), received_date)"
    delayed_lines_df = with_columns(
        wh["staging.purchase_orders"], received_date=delayed_date_expr
    )
    modified_wh = wh.with_tables({"staging.purchase_orders": delayed_lines_df})
    assert_tables_equal(
        *(predictions.late_probabilities(warehouse) for warehouse in (wh, modified_wh))
    )


def test_odds_model_raises_when_fit_does_not_converge(spark, monkeypatch):
    monkeypatch.setattr("plumbline.analysis.odds.MAX_ITERATIONS", 1)
    training_df = spark.range(3000).selectExpr(
        "id % 3 AS level", "id % 10 < 2 + 3 * level AS hit"
    )
    with pytest.raises(ConvergenceError):
        OddsModel.fit(training_df, "hit", {"signal": "level", "echo": "-level"})


def test_odds_model_ignores_noise_and_does_not_double_count_redundant_features(spark):
    rng = random.Random(6)
    rates = {"a": 0.8, "b": 0.3, None: 0.5}
    rows = [
        (level, rng.randrange(50), rng.random() < rate)
        for level, rate in rates.items()
        for _ in range(2000)
    ]
    training_df = create_literal_df(spark, rows, "level string, noise int, hit boolean")
    model = OddsModel.fit(
        training_df,
        "hit",
        {"signal": "level", "echo": "upper(level)", "noise": "noise"},
    )
    assert set(model.weights) == {"signal", "echo"}
    test_df = create_literal_df(
        spark, [(level, 0) for level in (*rates, "unseen")], "level string, noise int"
    )
    assert collect_by_key(model.score(test_df, "p"), "level", "p") == pytest.approx(
        {**rates, "unseen": 0.53}, abs=0.03
    )


@pytest.mark.parametrize(
    ("outcomes", "expected"), [([], 0.5), ([True] * 4, 0.9), ([False] * 4, 0.1)]
)
def test_odds_model_uses_smoothed_prior_for_empty_or_single_class_data(
    spark, outcomes, expected
):
    training_df = create_literal_df(
        spark, enumerate(outcomes), "level int, hit boolean"
    )
    scored_df = OddsModel.fit(training_df, "hit", {"only": "level"}).score(
        create_literal_df(spark, [(None,)], "level int"), "p"
    )
    assert scored_df.first().p == pytest.approx(expected)
