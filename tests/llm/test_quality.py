"""Tests for quality metrics against a reference implementation, and for outlier thresholds per language and source."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from plumbline.llm import quantiles
from plumbline.llm.quality import (
    COUNT_COLUMNS,
    evaluate_quality,
    drop_low_quality_documents,
)
from plumbline.llm.queries import quality_verdicts
from plumbline.operators import joins
from plumbline.operators.frames import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_unchanged,
    make_documents,
    random_text,
    row_counts,
    split_words,
)
from tests.support.compare import collect_by_key


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    num_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * num_repeated > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        base_failed,
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    body = random_text(rng, 50)
    phrase = random_text(rng, 25)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "x\r\nx\nx\n \n \nx\r",
        "#*$%&|<>!",
        random_text(rng, 49),
        body,
        f"{phrase} {body} {phrase}",
        f"{phrase} {body[body.index(' '):]} {phrase}",
        random_text(rng, 150_000),
        "spam " * 50_000,
        *("".join(rng.choices("ab \n#é", k=300)) for _ in range(30)),
    ]
    rows = [*enumerate(texts), (None, body), (11, body), (11, "same id, other text")]
    quality_df = evaluate_quality(make_documents(spark, rows))
    assert row_counts(quality_df, "doc_id", *COUNT_COLUMNS, "base_failed") == Counter(
        (doc_id, *reference_metrics(text)) for doc_id, text in rows
    )
    assert quality_df.filter("kept IS NULL OR base_failed AND kept").isEmpty()


@pytest.mark.parametrize(
    "hot_keys",
    [joins.HOT_KEYS, 1],
    ids=["all fences broadcast", "most fences shuffled"],
)
def test_outlier_thresholds_are_computed_per_group(spark, monkeypatch, hot_keys):
    monkeypatch.setattr(joins, "HOT_KEYS", hot_keys)
    rng = random.Random(2)
    text_factories = {
        ("en", "web"): lambda: random_text(rng, 80),
        ("en", "news"): lambda: random_text(rng, 80),
        (None, None): lambda: random_text(rng, 80),
        ("fr", "web"): lambda: random_text(rng, 80),
        ("de", "web"): lambda: random_text(rng, 80, letters=(9, 13)),
        ("xx", "code"): lambda: random_text(rng, 80, letters=(2, 6)).replace(" ", "$ "),
    }
    baseline = [
        (make_text(), *group)
        for group, make_text in text_factories.items()
        for _ in range(60)
    ]
    long_words = text_factories["de", "web"]()
    code = text_factories["xx", "code"]()
    uppercase_text = random_text(rng, 80).upper()
    cases = {
        (long_words, "de", "web"): [],
        (long_words, "de", "too small for own fences"): [],
        (long_words, "too small for own fences", "web"): ["word_length"],
        (long_words, "en", "web"): ["word_length"],
        (long_words, None, None): ["word_length"],
        (code, "xx", "code"): [],
        (code, "en", "web"): ["symbols"],
        (uppercase_text, "en", "news"): ["capitals"],
    }
    duplicate_outliers = [(uppercase_text, "en", "news")] * 300
    rows = [
        (doc_id, *row)
        for doc_id, row in enumerate([*cases, *baseline, *duplicate_outliers])
    ]
    expected = {doc_id: cases.get(tuple(row), []) for doc_id, *row in rows}
    assert (
        collect_by_key(
            evaluate_quality(make_documents(spark, rows)), "doc_id", "outliers"
        )
        == expected
    )

    docs_df = make_documents(
        spark, [*rows, rows[0], (None, *baseline[0]), (None, None, "en", "web")]
    )
    filtered_df = drop_low_quality_documents(docs_df)
    assert row_counts(filtered_df, "doc_id") == Counter(
        zip([0, None, *(key for key in expected if not expected[key])])
    )
    assert_columns_unchanged(filtered_df, docs_df)


def test_sparse_signal_thresholds_adapt_to_each_source_tail(spark):
    rng = random.Random(4)

    def make_signal_texts(percent):
        phrase = random_text(rng, percent // 2)
        return {
            "duplicate_lines": "\n".join(
                "yes" if 5 * index <= percent else random_text(rng, 30)
                for index in range(20)
            ),
            "repeated_words": f"{phrase} {random_text(rng, 110 - percent)} {phrase}",
            "symbols": random_text(rng, 100).replace(" ", "% ", percent // 2),
        }

    # Synthetic sources: one clean, one with a few texts with elevated signals, and one with as many obvious spam texts.
    tail_texts = {
        "plain": [],
        "forum": [text for _ in range(4) for text in make_signal_texts(30).values()],
    }
    tail_texts["spammed"] = [
        random_text(rng, 80).replace(" ", "### ") for _ in range(12)
    ]
    cases = [
        (text, source, signal)
        for source in tail_texts
        for signal, text in make_signal_texts(50).items()
    ]
    baseline = [
        (text, source)
        for source in tail_texts
        for text in tail_texts[source] + [random_text(rng, 80) for _ in range(60)]
    ]
    rows = [
        (doc_id, text, "en", source)
        for doc_id, (text, source, *_) in enumerate(cases + baseline)
    ]
    outliers_by_id = collect_by_key(
        evaluate_quality(make_documents(spark, rows)), "doc_id", "outliers"
    )
    for doc_id, (_, source, signal) in enumerate(cases):
        assert outliers_by_id[doc_id] == ([] if source == "forum" else [signal])
    assert not any(
        outliers_by_id[doc_id]
        for doc_id, text, *_ in rows[len(cases) :]
        if "###" not in text
    )


def test_merged_sketches_match_direct_sketches_and_meet_error_bound(spark):
    values = np.random.default_rng(3).lognormal(size=5000)
    values_df = create_literal_df(
        spark,
        [(0, index % 7, value) for index, value in enumerate(values)],
        "a int, b int, v double",
    )
    merged_df = quantiles.merge(
        quantiles.build_sketches(values_df, ["a", "b"], "v"), ["a"]
    )
    assert row_counts(merged_df) == row_counts(
        quantiles.build_sketches(values_df, ["a"], "v")
    )
    estimated = quantiles.quantiles(merged_df, ["a"], low=0.25, high=0.99).first()
    exact = np.quantile(values, [0.25, 0.99], method="inverted_cdf")
    assert [estimated.low, estimated.high] == pytest.approx(
        exact, rel=quantiles.RELATIVE_ERROR
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None), (2, "too short")]],
    ids=["empty", "nothing to set fences by"],
)
def test_empty_or_too_short_input_returns_no_rows(spark, rows):
    assert drop_low_quality_documents(make_documents(spark, rows)).isEmpty()


def test_verdicts_agree_with_sample_labels(spark, samples):
    labels_df = spark.read.parquet(str(samples / "sf0.01/labels.parquet"))
    verdicts_df = (
        quality_verdicts(spark, str(samples / "sf0.01"))
        .filter("n_words >= 50")
        .join(labels_df, "doc_id")
    )
    confusion_matrix = row_counts(verdicts_df, "quality", "kept")
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
