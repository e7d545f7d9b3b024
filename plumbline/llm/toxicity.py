"""Toxicity scoring with a subword classifier trained on labelled documents."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from plumbline.llm.batches import Blocks, map_arrow_blocks
from plumbline.llm.subwords import SubwordBags, SubwordClassifier, Training, train
from plumbline.operators.frames import (
    select_columns,
    with_columns,
    create_literal_df,
    union_by_name,
    aggregate_by,
)
from plumbline.sources.scratch import Scratch

MAX_EXAMPLES_PER_CLASS = 5000
MAX_BYTES_PER_CLASS = 24 * 2**20


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES_PER_CLASS,
    max_bytes: int = MAX_BYTES_PER_CLASS,
    training: Training = Training(),
) -> SubwordClassifier:
    """Train a classifier on the full texts of a sample of the documents whose `toxic` label is 0 or 1.

    For each class, the sample is the first `max_examples` documents in hash order, limited to `max_bytes` in total.
    Only the sample is broadcast or collected. A document with multiple labels is toxic if any label is 1, and one
    with multiple texts uses the text that sorts first. Other label values, null ids and null texts are ignored.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND int(toxic) IN (0, 1)")
    doc_labels = with_columns(
        aggregate_by(valid_labels, "doc_id", toxic="max(int(toxic))"),
        lot=f"xxhash64({training.seed}L, doc_id)",
    )
    sampled_labels = union_by_name(
        doc_labels.filter(f"toxic = {label}")
        .orderBy("lot", "doc_id")
        .limit(max_examples)
        for label in (0, 1)
    )
    texts = (
        docs.select("doc_id", "text")
        .filter(f"octet_length(text) <= {max_bytes}")
        .join(F.broadcast(sampled_labels), "doc_id")
    )
    with Scratch(docs.sparkSession) as scratch:
        examples = scratch.store(
            aggregate_by(texts, ["toxic", "lot", "doc_id"], text="min(text)")
        )
        doc_sizes = select_columns(
            examples, "lot", "doc_id", "toxic", size="octet_length(text)"
        ).collect()
        selected_ids = create_literal_df(
            docs.sparkSession,
            zip(_select_within_budget(doc_sizes, max_bytes)),
            "doc_id bigint",
        )
        sample = (
            examples.join(F.broadcast(selected_ids), "doc_id", "left_semi")
            .toArrow()
            .sort_by("doc_id")
        )
    return train(
        *_augment_with_diluted_texts(
            sample["text"].combine_chunks(), sample["toxic"].to_numpy()
        ),
        2,
        training,
    )


def score_toxicity(docs: DataFrame, model: SubwordClassifier) -> DataFrame:
    """Return one row per input row: `doc_id`, the full text's `score` in [0, 1], and `predicted` (1 if score >= 0.5).

    The score depends only on the text, so duplicate rows get the same score. Null or empty text is scored from the
    biases alone. Other columns are ignored, and empty input returns an empty result. The broadcast model has a fixed
    size of 17 MB.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_partition(blocks: Blocks) -> Blocks:
        for block in blocks:
            scores = broadcast_model.value.probabilities(SubwordBags(block["text"]))[
                :, 1
            ]
            yield pa.record_batch(
                {"doc_id": block["doc_id"], "score": np.ascontiguousarray(scores)}
            )

    scored = map_arrow_blocks(
        select_columns(docs, "text", doc_id="bigint(doc_id)"),
        score_partition,
        "doc_id bigint, score double",
    )
    return with_columns(scored, predicted="int(score >= 0.5)")


def _augment_with_diluted_texts(
    texts: pa.Array, labels: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Append toxic-plus-clean text pairs labelled as toxic, so the model learns to detect half the usual signal."""
    toxic_indices = np.flatnonzero(labels == 1)
    clean_indices = np.flatnonzero(labels == 0)
    n_pairs = min(len(toxic_indices), len(clean_indices))
    diluted = pc.binary_join_element_wise(
        texts.take(toxic_indices[:n_pairs]), texts.take(clean_indices[:n_pairs]), " "
    )
    return pa.concat_arrays([texts, diluted]), np.append(
        labels, labels[toxic_indices[:n_pairs]]
    )


def _select_within_budget(doc_sizes: list[Row], max_bytes: int) -> Iterator[int]:
    bytes_by_class = Counter()
    for _, doc_id, label, size in sorted(doc_sizes):
        if bytes_by_class[label] + size <= max_bytes:
            bytes_by_class[label] += size
            yield doc_id
