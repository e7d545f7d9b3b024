"""Tests that source targets match an iterative reference allocation and word budgets are met exactly."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter, defaultdict

import pytest

from plumbline.llm.mixing import MixConfig, mix_documents, plan_mix
from plumbline.llm.prefix_sums import add_prefix_sums
from plumbline.operators.frames import create_literal_df
from plumbline.sources.scratch import Scratch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_unchanged,
    make_documents,
    random_text,
    row_counts,
    split_words,
)
from tests.support.settings import CLUSTER_LIKE_CONF, configured

RECIPE = MixConfig(weights=(5, 2, 1))


def reference_allocation(sizes, weights, max_epochs=3):
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        unit_share = (sum(sizes.values()) - sum(capped.values())) / (
            sum(uncapped.values()) or 1
        )
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if unit_share * uncapped[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: unit_share * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    doc_counts = {
        "Zeta": 2,
        "alpha": 40,
        "big": 400,
        "c": 25,
        "é": 60,
        "\uffff": 30,
        "😀": 50,
        None: 20,
    }
    texts = [
        (random_text(rng, rng.randint(1, 60)), source)
        for source, count in doc_counts.items()
        for _ in range(count)
    ]
    texts += [*((text, "alpha") for text in EDGE_CASE_TEXTS), (None, "without words")]
    return [
        (doc_id, text, "en", source) for doc_id, (text, source) in enumerate(texts)
    ] + [(None, "no id", "en", "c")]


def test_each_source_meets_its_target_exactly(spark, rows):
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_allocation(
        sizes, dict(zip(sorted_sources, itertools.cycle(RECIPE.weights)))
    )

    with configured(spark, CLUSTER_LIKE_CONF):
        plan_df = plan_mix(make_documents(spark, rows), RECIPE)
    rows_by_source = defaultdict(list)
    for row in plan_df.collect():
        rows_by_source[row.source].append(row)
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        epochs = row.target / max(row.source_size, 1)
        assert (
            math.floor(epochs) * row.size
            <= row.taken
            <= math.ceil(epochs) * row.size
            <= 3 * row.size
        )
    for source, source_rows in rows_by_source.items():
        assert abs(sum(row.taken for row in source_rows) - targets[source]) <= 0.5
        assert sum(row.taken % row.size > 0 for row in source_rows if row.size) <= 1
    assert row_counts(plan_df, "doc_id", "size") == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, *_ in rows
    )
    assert row_counts(plan_df) == row_counts(
        plan_mix(make_documents(spark, rows[::-1], partitions=1), RECIPE)
    )


def test_mixed_documents_match_plan(spark, rows):
    docs_df = make_documents(spark, rows)
    text_by_id = {doc_id: text for doc_id, text, *_ in rows}
    mixed_df = mix_documents(docs_df, RECIPE)
    word_counts = Counter()
    for row in mixed_df.collect():
        assert text_by_id[row.doc_id].startswith(row.text)
        word_counts[row.doc_id] += len(split_words(row.text))
    assert word_counts == {
        row.doc_id: row.taken
        for row in plan_mix(docs_df, RECIPE).collect()
        if row.taken
    }
    assert_columns_unchanged(mixed_df, docs_df)


def test_plan_handles_named_weights_and_duplicate_rows(spark):
    ten_words = "a b c d e f g h i j"
    rows = [(1, ten_words, "en", "listed")] * 4 + [
        (2, ten_words, "en", None),
        (3, ten_words, "en", "unlisted"),
    ]
    plan_df = plan_mix(
        make_documents(spark, rows), MixConfig({"listed": 5.0, None: 1.0})
    )
    assert row_counts(plan_df, "doc_id", "target", "taken") == {
        (1, 50, 12): 4,
        (2, 10, 10): 1,
        (3, 0, 0): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert mix_documents(make_documents(spark, []), RECIPE).isEmpty()


def test_prefix_sums_split_large_group_across_range_partitions(spark):
    rows = [(None if i % 10 else i % 30, i, i % 7) for i in range(2000)]
    with configured(spark, CLUSTER_LIKE_CONF), Scratch(spark) as scratch:
        prefix_sums_df = add_prefix_sums(
            create_literal_df(spark, rows, "g int, o int, v int"),
            ["g"],
            ["o"],
            scratch,
            before="v",
        )
        actual = prefix_sums_df.selectExpr(
            "*", "spark_partition_id() AS task"
        ).collect()
    assert max(Counter(row.task for row in actual).values()) < len(rows) / 4
    running_totals = Counter()
    for row in sorted(actual, key=lambda row: row.o):
        assert row.before == running_totals[row.g]
        running_totals[row.g] += row.v
