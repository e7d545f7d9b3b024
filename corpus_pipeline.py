"""Corpus preprocessing pipeline: quality filtering, line and near-duplicate removal, source mixing, tokenization.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Every stage except the
last preserves the document columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumbline.llm.jaccard import drop_near_duplicates
from plumbline.llm.line_dedup import drop_duplicate_lines
from plumbline.llm.mixing import mix_documents
from plumbline.llm.quality import drop_low_quality_documents
from plumbline.llm.queries import MIX_CONFIG, read_table, tokenize
from plumbline.sources.scratch import Scratch, store


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base quality rule and are within the outlier bounds for their language and source."""
    return drop_low_quality_documents(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence. Documents with no remaining lines are dropped."""
    return drop_duplicate_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to each source's budget."""
    return mix_documents(docs, MIX_CONFIG)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs, with digests of the IDs and of the decoded bytes."""
    return tokenize(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, writing intermediate results as Parquet to the shared directory."""
    *early_stages, penultimate_stage, final_stage = (stage for _, stage in STAGES)
    docs = read_table(spark, sf_dir, "documents")
    with Scratch(spark) as scratch:
        for stage in early_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        docs = store(penultimate_stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
