"""Entry points that run each operator on a full table with production settings, given a session and table directory."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from plumbline.llm.bpe import BytePairCodec
from plumbline.llm.jaccard import group_near_duplicates
from plumbline.llm.line_dedup import dedupe_lines
from plumbline.llm.mixing import MixConfig, plan_mix
from plumbline.llm.quality import COUNT_COLUMNS, evaluate_quality
from plumbline.llm.sharding import assign_shards
from plumbline.llm.token_counts import count_tokens
from plumbline.llm.top_k import quantise, top_k
from plumbline.llm.toxicity import fit_toxicity, score_toxicity
from plumbline.llm.vocabularies import (
    read_merge_list,
    read_ranks,
    resolve_tokenizer_path,
)
from plumbline.operators.frames import select_columns, with_columns
from plumbline.session import scale_shuffle_partitions
from plumbline.sources.files import Folder
from plumbline.sources.scratch import Scratch

HELD_OUT = "coalesce(crc32(string(doc_id)) % 5 = 0, false)"
IS_QUERY = "vec_id % 100 = 0"
NEIGHBOURS = 10
ENCODING_RANKS = "byte_bpe_multi_50k.tiktoken"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
MIX_CONFIG = MixConfig(weights=(5, 2, 1))
SHARDS = 8

_DIGEST_SCHEMA = (
    "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
)

# Brute-force DuckDB reference queries for two of the operators. They compare all pairs, so use them on small tables.
NEAREST_VECTORS_SQL = f"""
WITH vectors AS (
    SELECT vec_id, min([floor(1024 * x::DOUBLE) FOR x IN embedding]) AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) GROUP BY vec_id
), scores AS (
    SELECT asking.vec_id AS query_id, other.vec_id, list_inner_product(asking.vector, other.vector)::BIGINT AS score
    FROM (FROM vectors WHERE {IS_QUERY}) asking JOIN vectors other ON asking.vec_id <> other.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= {NEIGHBOURS}
"""
NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE lowered AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([words[i:i + 4] FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM lowered) WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT one.doc_id, other.doc_id AS partner
    FROM sized one JOIN sized other ON one.shingle = other.shingle AND one.doc_id <> other.doc_id
    GROUP BY ALL HAVING 100 * count(*) >= 80 * (max(one.size) + max(other.size) - count(*))
), reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT partner, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE doc_id = documents.doc_id) AS n_shingles,
       (SELECT min(origin) FROM reached WHERE doc_id = documents.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE doc_id = documents.doc_id) AS n_links
FROM documents
"""


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` and scale the session's shuffle partitions to its size."""
    scale_shuffle_partitions(spark, Folder(spark, tables_dir).size(f"{name}.parquet"))
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the base rule and the fences for its language and source."""
    evaluated = evaluate_quality(read_table(spark, tables_dir, "documents"))
    return evaluated.select("doc_id", *COUNT_COLUMNS, "base_failed", "kept", "outliers")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 20% holdout set."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_toxicity(
        docs, read_table(spark, tables_dir, "labels").filter(f"NOT {HELD_OUT}")
    )
    return score_toxicity(docs, model).selectExpr(
        "doc_id", f"{HELD_OUT} AS held_out", "score", "predicted"
    )


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove from each document the lines that are exact or near duplicates of an earlier line in the corpus."""
    return dedupe_lines(read_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each query vector's top-k neighbours by inner product, excluding the vector itself."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    return top_k(
        quantise(embeddings.filter(IS_QUERY)), quantise(embeddings), NEIGHBOURS
    )


def encoding_round_trip(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and of the decoded bytes."""
    return _load_codec(spark, tokenizer_dir).round_trip(
        read_table(spark, tables_dir, "documents"), _compute_digests, _DIGEST_SCHEMA
    )


def tokenize(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize `docs`, returning the columns of `encoding_round_trip` followed by the token `ids`."""

    def compute_digests_with_ids(block: pa.RecordBatch) -> pa.RecordBatch:
        return _compute_digests(block).append_column("ids", block["ids"])

    return _load_codec(docs.sparkSession, tokenizer_dir).round_trip(
        docs, compute_digests_with_ids, f"{_DIGEST_SCHEMA}, ids array<int>"
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's shingle count, near-duplicate group and link count."""
    return group_near_duplicates(read_table(spark, tables_dir, "documents"))


def token_counts(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context window."""
    merges = read_merge_list(resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir))
    counts = count_tokens(read_table(spark, tables_dir, "documents"), merges)
    return with_columns(counts, over_limit=f"n_tokens > {CONTEXT_TOKENS}")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for the mix."""
    return plan_mix(read_table(spark, tables_dir, "documents"), MIX_CONFIG)


def shard_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's shard, slot, stored size and checksum. Shards are balanced by row count."""
    text = "coalesce(text, '')"
    docs = read_table(spark, tables_dir, "documents")
    manifest = select_columns(
        docs, "doc_id", size=f"octet_length({text}) + 1L", text_crc32=f"crc32({text})"
    )
    # A range sort reads its input twice, so materialize the manifest to avoid rescanning the text.
    with Scratch(spark) as scratch:
        sharded = assign_shards(
            scratch.store(manifest), SHARDS, order=("doc_id", "text_crc32")
        )
    return sharded.selectExpr(
        *manifest.columns, "'rows' AS law", "shard", "slot", "int(NULL) AS grown_shard"
    )


def _load_codec(spark: SparkSession, tokenizer_dir: str | None) -> BytePairCodec:
    return BytePairCodec(
        spark, read_ranks(resolve_tokenizer_path(ENCODING_RANKS, tokenizer_dir))
    )


def _compute_digests(block: pa.RecordBatch) -> pa.RecordBatch:
    """Compute token counts and SHA-256 digests. Token IDs are hashed as little-endian 32-bit integers."""
    lengths = block["ids"].value_lengths().cast(pa.int64())
    sequences = np.split(
        block["ids"].flatten().to_numpy().astype("<u4"), np.cumsum(lengths)[:-1]
    )
    return pa.record_batch(
        {
            "doc_id": block["doc_id"],
            "n_tokens": lengths,
            "ids_sha256": [hashlib.sha256(ids).hexdigest() for ids in sequences],
            "decoded_sha256": [
                hashlib.sha256(decoded).hexdigest()
                for decoded in block["decoded"].to_pylist()
            ],
        }
    )
