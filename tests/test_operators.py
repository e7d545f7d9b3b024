"""Test operators against brute-force results, using multiple partitions and skewed keys."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.errors import SparkRuntimeException

from plumbline.operators.canonical import select_canonical_spellings
from plumbline.operators.components import component_roots
from plumbline.operators.dedupe import first_values, keep_first, mark_repeats
from plumbline.operators.frames import (
    create_literal_df,
    combine_single_rows,
    aggregate_by,
)
from plumbline.operators.joins import (
    lookup,
    lookup_with_key_counts,
    flag_matched_keys,
    require_unique,
)
from plumbline.operators.ranking import (
    add_row_numbers,
    rank_descending,
    add_share_of_total,
)
from plumbline.operators.timeseries import (
    add_forward_totals,
    build_month_spine,
    add_running_totals,
)
from tests.support.compare import collect_by_key
from tests.support.settings import CLUSTER_LIKE_CONF, configured, physical_plan


@pytest.fixture(autouse=True)
def like_a_cluster(spark):
    with configured(spark, CLUSTER_LIKE_CONF):
        yield


def make_repartitioned_df(spark, rows, schema):
    return create_literal_df(spark, rows, schema).repartition(7)


def largest_partition_share(df):
    partition_sizes = Counter(
        row[0] for row in df.selectExpr("spark_partition_id()", "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_lookup_allows_skew_join_between_aggregations(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": "40"}):
        df = spark.range(0, 60_000, 1, 16).selectExpr(
            "if(id % 3 = 0, 0, id % 5000) AS job", "xxhash64(id) AS load"
        )
        parent_df = aggregate_by(
            spark.range(10_000).selectExpr("id % 5000 AS job"), "job", copies="count(*)"
        )
        totals_df = aggregate_by(
            lookup(df, parent_df, "job"), "job", weight="sum(copies)", load="max(load)"
        )
        assert sum(row.weight for row in totals_df.collect()) == 120_000
        assert "skew=true" in physical_plan(totals_df)


@pytest.mark.parametrize("hot_keys", [2, 10_000])
def test_lookup_with_key_counts_distributes_hot_keys_and_matches_nulls(
    spark, monkeypatch, hot_keys
):
    monkeypatch.setattr("plumbline.operators.joins.HOT_KEYS", hot_keys)
    df = spark.range(0, 9000, 1, 32).selectExpr(
        "id", "if(id % 3 = 0, NULL, id % 300) AS job"
    )
    job_counts_df = aggregate_by(df, "job", copies="count(*)").filter(
        "job IS DISTINCT FROM 1"
    )
    expected = {
        n: 3000 if n % 3 == 0 else None if n % 300 == 1 else 30 for n in range(9000)
    }
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup_with_key_counts(df, job_counts_df, "job", "copies")
        assert collect_by_key(joined_df, "id", "copies") == expected
        assert largest_partition_share(joined_df) < 0.25


def test_duplicate_parent_keys_do_not_fan_out_and_nulls_do_not_match(spark):
    df = make_repartitioned_df(
        spark, [(1, "a"), (2, "b"), (3, None)], "id int, link string"
    )
    parent_df = make_repartitioned_df(spark, [("a",), ("a",), (None,)], "key string")
    assert collect_by_key(
        flag_matched_keys(df, "link", parent_df, "known"), "id", "known"
    ) == {1: True, 2: None, 3: None}


def test_require_unique_reports_duplicate_key(spark):
    with pytest.raises(SparkRuntimeException, match="more than one row for job b"):
        require_unique(
            make_repartitioned_df(spark, zip("abb"), "job string"), "job"
        ).collect()


def test_deduplication_operators_match_brute_force(spark):
    rng = random.Random(2)
    values = [None, "", "a", "B", "é", "😀", "￿"]
    rows = [
        (*rng.choices(values, k=3), rng.choice([True, True, False, None]))
        for _ in range(600)
    ]
    eligible_rows = sorted(
        (row for row in rows if row[3]),
        key=lambda row: [(v is None, v or "") for v in row[1:3]],
    )
    expected = Counter({row[0]: row for row in reversed(eligible_rows)}.values())

    df = make_repartitioned_df(spark, rows, "k string, a string, b string, ok boolean")
    marked_rows = mark_repeats(df, "k", ["a", "b"], "ok", "repeat").collect()
    assert (
        Counter(row[:4] for row in marked_rows if row.repeat)
        == Counter(eligible_rows) - expected
    )
    assert Counter(row[:4] for row in marked_rows) == Counter(rows)
    assert (
        Counter(map(tuple, keep_first(df.filter("ok"), "k", ["a", "b"]).collect()))
        == expected
    )
    assert (
        Counter(
            map(
                tuple,
                first_values(df.filter("ok"), "k", ["a", "b"], df.columns).collect(),
            )
        )
        == expected
    )


def test_mark_repeats_avoids_skew_on_exact_duplicates(spark):
    duplicates_df = spark.range(0, 20_000, 1, 64).selectExpr(
        "string(id div 20000) AS k", "id div 20000 AS v"
    )
    marked_df = mark_repeats(duplicates_df, "k", ["v"], "true", "repeat")
    assert marked_df.filter("NOT repeat").count() == 1
    assert largest_partition_share(marked_df) < 0.3


def test_row_numbers_are_consecutive_across_partitions(spark):
    names = [f"{i * 7919 % 1000:03d}" for i in range(1000)]
    numbered_df = add_row_numbers(
        make_repartitioned_df(spark, zip(names), "name string"), ["name"], "position"
    )
    assert collect_by_key(numbered_df, "name", "position") == {
        name: int(name) + 1 for name in names
    }
    assert largest_partition_share(numbered_df) < 0.3
    assert (
        add_row_numbers(
            make_repartitioned_df(spark, [], "name string"), ["name"], "position"
        ).collect()
        == []
    )


def test_ranks_and_shares_with_many_ties(spark):
    rng = random.Random(3)
    values = [rng.choice([None, 5, 5, 5, rng.randint(-9, 9)]) for _ in range(400)]
    rows = [
        (key, value, rng.choice([True, True, None])) for key, value in enumerate(values)
    ]
    ranked_df = rank_descending(
        make_repartitioned_df(spark, rows, "k int, v int, counts boolean"),
        "v",
        "counts",
        "k",
        "rank",
    )
    sorted_values = sorted(
        (v for _, v, eligible in rows if eligible), key=lambda v: (v is None, -(v or 0))
    )
    assert collect_by_key(ranked_df, "k", "rank") == {
        k: sorted_values.index(v) + 1 if eligible else None for k, v, eligible in rows
    }

    total = sum(v for _, v, _ in rows if v and v > 0)
    shares = collect_by_key(
        add_share_of_total(ranked_df, "v", "v > 0", "share"), "k", "share"
    )
    assert shares == {k: v / total if v and v > 0 else None for k, v, _ in rows}


def test_canonical_spelling_is_most_frequent_with_ties_broken_by_sort_order(spark):
    names_df = make_repartitioned_df(
        spark, zip(["ab", "AB", "ab", "Cd", "CD", None]), "name string"
    )
    actual = collect_by_key(
        select_canonical_spellings(names_df, lambda name: f"lower({name})"),
        "spelling",
        "canonical",
        "occurrences",
    )
    assert actual == {
        "ab": ("ab", 2),
        "AB": ("ab", 1),
        "Cd": ("CD", 1),
        "CD": ("CD", 1),
    }


def test_window_totals_match_brute_force(spark):
    rng = random.Random(4)
    rows = [
        (key, date(2026, 1, 1) + timedelta(n), n % 4)
        for key in "ab"
        for n in rng.sample(range(60), 25)
    ]
    df = add_forward_totals(
        make_repartitioned_df(spark, rows, "k string, day date, n int"),
        "k",
        "day",
        7,
        ahead="n",
    )
    for row in add_running_totals(df, "k", "day", so_far="n").collect():
        day_offsets = [
            ((day - row.day).days, n) for key, day, n in rows if key == row.k
        ]
        assert row.ahead == sum(n for offset, n in day_offsets if 0 <= offset < 7)
        assert row.so_far == sum(n for offset, n in day_offsets if offset <= 0)


def test_month_spine(spark):
    spans = [
        (key, date(2024, 1, 30), months) for key, months in enumerate([3, 0, -2, None])
    ]
    spine_df = build_month_spine(
        make_repartitioned_df(spark, spans, "k int, start date, months bigint"),
        "start",
        "months",
    )
    month_ends = collect_by_key(spine_df, "month_number", "month_end")
    assert month_ends == {
        1: date(2024, 1, 31),
        2: date(2024, 2, 29),
        3: date(2024, 3, 31),
    }


def test_connected_components_match_min_label_propagation(spark):
    rng = random.Random(5)
    chain = rng.sample(range(1000, 1300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2100, leaf) for leaf in range(2000, 2200)),
        *((rng.randrange(200), rng.randrange(200)) for _ in range(120)),
        (7000, 7000),
        (7001, None),
        (None, None),
    ]
    roots = {node: node for edge in edges if None not in edge for node in edge}
    while unmerged_edges := [
        edge for edge in edges if None not in edge and roots[edge[0]] != roots[edge[1]]
    ]:
        for src, dst in unmerged_edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    actual = collect_by_key(
        component_roots(make_repartitioned_df(spark, edges, "a int, b int")),
        "node",
        "root",
    )
    assert actual == {node: root for node, root in roots.items() if node != root}


def test_combine_single_rows_handles_aggregates_of_empty_input(spark):
    non_empty_df = spark.range(3)
    empty_df = spark.range(0)
    combined_df = combine_single_rows(
        aggregate_by(non_empty_df, a="sum(id)"),
        aggregate_by(empty_df, b="sum(id)", c="count(*)"),
    )
    assert [tuple(row) for row in combined_df.collect()] == [(3, None, 0)]
