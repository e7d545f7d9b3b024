"""Test BPE encoding and token counting against the tiktoken and tokenizers reference implementations."""

from __future__ import annotations

import hashlib
import random
import struct
from collections import Counter

import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from tokenizers import Regex, Tokenizer, normalizers

from plumbline.llm import bpe, queries, token_counts
from plumbline.llm.bpe import SPLIT_PATTERN, BytePairCodec
from plumbline.llm.characters import mask_recent_unicode
from plumbline.llm.token_counts import TokenCounter, count_tokens
from plumbline.llm.vocabularies import (
    read_merge_list,
    read_ranks,
    resolve_tokenizer_path,
)
from plumbline.operators.frames import create_literal_df
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, random_text, row_counts
from tests.support.compare import collect_by_key

# Synthetic fragments that exercise edge cases in pre-tokenization and BPE merging.
FRAGMENTS = [
    *"'''   \n\t\r\x0b\x1c\x85\u00a0\u2003\u3000\x00srelvtmdS1٣½.!-é建😀\u0301",
    "'s",
    "'ll",
    "'re",
    " '",
    "the",
    " the",
    "ing",
    "aaa",
    "000",
    "====",
    "<|endoftext|>",
    "<|endoftext",
    "|>",
    "\ua7ce",
    "\U000323b0",
    "\U00011de0",
]


@pytest.fixture(scope="module")
def texts(samples):
    rng = random.Random(9)
    lengths = (bpe.MAX_QUERY_WORD_LENGTH, bpe.MAX_QUERY_WORD_LENGTH + 1, 20_001)
    return [
        *EDGE_CASE_TEXTS,
        *(
            "".join(rng.choices(FRAGMENTS, k=rng.choice([2, 3, 5, 200])))
            for _ in range(1500)
        ),
        *(
            (pattern * length)[:length]
            for pattern in (*"a \n-0建", "ha", "abc", "'s")
            for length in lengths
        ),
        *("x" * offset + "-" * 3000 + "<|endoftext|>" for offset in range(5)),
        random_text(rng, 3000).replace(" ", ""),
        random_text(rng, 30_000),
        *pq.read_table(samples / "sf0.001/documents.parquet")["text"].to_pylist(),
    ]


@pytest.fixture(scope="module")
def rows(texts):
    return [*enumerate(texts), (7, texts[7]), (None, "no id")]


@pytest.fixture(scope="module")
def tables_dir(spark, rows, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("tables")
    make_documents(spark, rows).write.parquet(str(output_dir / "documents.parquet"))
    return str(output_dir)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(resolve_tokenizer_path(queries.ENCODING_RANKS))


@pytest.fixture(scope="module")
def merges():
    return read_merge_list(resolve_tokenizer_path(queries.COUNTING_TOKENIZER))


def reference_token_counts(texts):
    tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(queries.COUNTING_TOKENIZER))
    )
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def test_round_trip_matches_tiktoken_ids_and_original_bytes(
    spark, rows, tables_dir, ranks
):
    reference_encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def summarize_encoding(text):
        ids = reference_encoding.encode_ordinary(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return (
            len(ids),
            hashlib.sha256(packed).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    expected = Counter(
        (doc_id, *summarize_encoding(text or "")) for doc_id, text in rows
    )
    assert row_counts(queries.encoding_round_trip(spark, tables_dir)) == expected


def test_ties_merge_leftmost_and_exact_token_matches_skip_merging(spark):
    # Synthetic vocabulary in which "xyz" is unreachable through merges.
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"bc": 256,
        b"aa": 257,
        b"ab": 258,
        b"xyz": 259,
    }
    codec = BytePairCodec(spark, ranks)
    decoded_df = codec.decode(
        codec.encode(
            make_documents(spark, enumerate(["aaa", "abc", "xyz", "xyzx", None]))
        )
    )
    assert collect_by_key(decoded_df, "doc_id", "ids", "decoded") == {
        0: ([257, 97], b"aaa"),
        1: ([97, 256], b"abc"),
        2: ([259], b"xyz"),
        3: (list(b"xyzx"), b"xyzx"),
        4: ([], b""),
    }
    malformed_df = create_literal_df(
        spark,
        enumerate([[97, 999], [97, None], None, [200]]),
        "doc_id int, ids array<int>",
    )
    assert collect_by_key(codec.decode(malformed_df), "doc_id", "decoded") == {
        0: None,
        1: None,
        2: None,
        3: b"\xc8",
    }


def test_token_counts_match_reference_tokenizer(spark, rows, tables_dir):
    counts = reference_token_counts(text for _, text in rows)
    expected = Counter(
        (doc_id, len((text or "").encode()), n, n > 512)
        for (doc_id, text), n in zip(rows, counts)
    )
    assert row_counts(queries.token_counts(spark, tables_dir)) == expected


def test_token_counts_are_exact_with_small_chunks_mispredictions_and_cache_eviction(
    texts, merges, monkeypatch
):
    for name, value in {
        "CHUNK": 7,
        "RUN_UP": 1,
        "LANES": 50,
        "REMEMBERED_TRANSITIONS": 5000,
    }.items():
        monkeypatch.setattr(token_counts, name, value)
    short_texts = [text for text in texts[::4] if text and len(text) < 1000]
    assert TokenCounter(merges).count(
        short_texts
    ).to_pylist() == reference_token_counts(short_texts)


@pytest.mark.parametrize("kind", [r"\p{L}", r"\p{N}", r"\s"])
def test_unicode_character_classes_match_reference_tokenizers(kind):
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    matched_chars = "".join(regex.findall(kind, mask_recent_unicode(all_chars)))
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    reference_encoding = tiktoken.Encoding(
        "own", pat_str=kind, mergeable_ranks=byte_ranks, special_tokens={}
    )
    assert set(matched_chars) == set(
        bytes(reference_encoding.encode_ordinary(all_chars)).decode()
    )
    assert set(matched_chars) == set(all_chars) - set(
        normalizers.Replace(Regex(kind), "").normalize_str(all_chars)
    )


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        read_merge_list(resolve_tokenizer_path("word_bpe_49k.json"))


def test_empty_input_returns_empty_output(spark, ranks, merges):
    assert BytePairCodec(spark, ranks).encode(make_documents(spark, [])).isEmpty()
    assert count_tokens(make_documents(spark, []), merges).isEmpty()
