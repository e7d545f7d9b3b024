"""End-to-end tests that the corpus pipeline output reflects every stage."""

from __future__ import annotations

import hashlib
import random

import corpus_pipeline
from plumbline.llm.queries import ENCODING_RANKS
from plumbline.llm.vocabularies import read_ranks, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, random_text


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(13)
    banner = random_text(rng, 10)
    bodies = [random_text(rng, 100) for _ in range(6)]
    first_text = f"{banner}\n{random_text(rng, 90)}"
    texts = [first_text, f"{bodies[0]}\n{banner}!", *bodies[1:]]
    low_quality_texts = [
        random_text(rng, 100).replace(" ", "### "),
        "spam " * 100,
        *EDGE_CASE_TEXTS,
    ]
    texts_to_drop = [bodies[1], f"{bodies[2]} and some more", *low_quality_texts]
    rows = [
        (doc_id, text, "en", "a" if doc_id == 1 else "b")
        for doc_id, text in enumerate(texts + texts_to_drop)
    ]
    make_documents(spark, [*rows, rows[4]]).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    token_by_rank = {
        rank: token
        for token, rank in read_ranks(resolve_tokenizer_path(ENCODING_RANKS)).items()
    }
    output_doc_ids = []
    for row in corpus_pipeline.run(spark, str(tmp_path)).collect():
        decoded = b"".join(token_by_rank[token] for token in row.ids)
        assert (row.n_tokens, row.decoded_sha256) == (
            len(row.ids),
            hashlib.sha256(decoded).hexdigest(),
        )
        assert decoded.decode() == [first_text, *bodies][row.doc_id]
        output_doc_ids.append(row.doc_id)

    # Source a is allocated 5/7 of the 700 words but is capped at three epochs, so source b supplies the remaining 400.
    assert (output_doc_ids.count(1), len(output_doc_ids), len(set(output_doc_ids))) == (
        3,
        7,
        5,
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
