"""Test toxicity classification on held-out documents and unseen spellings. The insults are synthetic test data."""

from __future__ import annotations

import random

import numpy as np
import pytest

from plumbline.llm.queries import toxicity_scores
from plumbline.llm.subwords import Training
from plumbline.llm.toxicity import fit_toxicity, score_toxicity
from plumbline.operators.frames import create_literal_df
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, random_text, row_counts
from tests.support.compare import collect_by_key

INSULTS = ["blockhead", "nincompoop", "scoundrel"]
MISSPELLED = ["blokhead", "ninc0mpoop", "SCOUNDRELLS!"]
SHORT_TRAINING = Training(steps=60)


def random_text_with_words(rng, words):
    return " ".join(f"{random_text(rng, 12)} {rng.choice(words)}" for _ in range(5))


def make_labels(spark, labels):
    return create_literal_df(spark, labels, "doc_id bigint, toxic int")


def test_detects_unseen_misspellings(spark):
    rng = random.Random(10)
    texts = [
        (
            random_text_with_words(rng, INSULTS)
            if doc_id % 4 == 0
            else random_text(rng, 65)
        )
        for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(406)]
    labels += [(0, 0), (1, None), (2, 7), (None, 1), (999, 1)]
    model = fit_toxicity(
        make_documents(spark, enumerate(texts + EDGE_CASE_TEXTS)),
        make_labels(spark, labels),
        training=SHORT_TRAINING,
    )

    misspelled_texts = [
        *(random_text_with_words(rng, [word]) for word in MISSPELLED),
        random_text_with_words(rng, MISSPELLED) * 2000,
    ]
    clean_texts = [random_text(rng, 65), random_text(rng, 100_000)]
    rows = [
        *enumerate([*misspelled_texts, *clean_texts, *EDGE_CASE_TEXTS]),
        (None, clean_texts[0]),
    ]
    scores = collect_by_key(
        score_toxicity(make_documents(spark, rows), model),
        "doc_id",
        "score",
        "predicted",
    )
    assert [scores[doc_id][1] for doc_id in range(6)] == [1, 1, 1, 1, 0, 0]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for score, predicted in scores.values()
    )
    assert (
        scores[None] == pytest.approx(scores[4])
        and scores[6] == scores[7] == scores[8]
        and not scores[6][1]
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    rng = random.Random(11)
    rows = [(doc_id, random_text(rng, 20)) for doc_id in range(200)]
    labels_df = make_labels(spark, [(doc_id, doc_id % 2) for doc_id in range(200)])
    row_limited, repartitioned, byte_limited = (
        fit_toxicity(
            make_documents(spark, rows, num_partitions),
            labels_df,
            training=Training(steps=5),
            **limits,
        ).embeddings
        for num_partitions, limits in (
            (1, {"max_examples": 2}),
            (5, {"max_examples": 2}),
            (2, {"max_bytes": 300}),
        )
    )
    assert np.array_equal(row_limited, repartitioned)
    for embeddings in (row_limited, byte_limited):
        assert 0 < embeddings.any(axis=1).sum() <= 2 * 300 * 3


def test_empty_training_set_gives_neutral_scores(spark):
    model = fit_toxicity(make_documents(spark, []), make_labels(spark, []))
    scored_df = score_toxicity(
        make_documents(spark, [(1, "any text"), (2, None)]), model
    )
    assert collect_by_key(scored_df, "doc_id", "score") == {1: 0.5, 2: 0.5}
    assert score_toxicity(make_documents(spark, []), model).isEmpty()


def test_holdout_has_high_recall_and_low_false_positive_rate(spark, samples):
    labels_df = spark.read.parquet(str(samples / "sf0.1/labels.parquet"))
    holdout_df = (
        toxicity_scores(spark, str(samples / "sf0.1"))
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    confusion_matrix = row_counts(holdout_df, "toxic", "predicted")
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]
