"""SQL expressions for text, and helpers for passing whole document rows through an operator."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions import Sql
from plumbline.operators.frames import select_columns

# Whitespace is the ASCII space, tab, line feed, vertical tab, form feed and carriage return.
SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"


def split_words(text: Sql) -> Sql:
    """Split the text into words on whitespace. Null text gives an empty array."""
    return f"regexp_extract_all(coalesce({text}, ''), r'{NOT_SPACE}+', 0)"


def word_count(text: Sql) -> Sql:
    """Count the words in the text. Null text gives 0."""
    return f"bigint(size({split_words(text)}))"


def first_words(text: Sql, count: Sql) -> Sql:
    """Truncate the text after its first `count` words."""
    return f"array_join(slice(split({text}, r'(?<={NOT_SPACE})(?={SPACE})'), 1, int({count})), '')"


def split_lines(text: Sql) -> Sql:
    """Split the text on line feeds. Null text gives null."""
    return rf"split({text}, '\n')"


def has_word(text: Sql) -> Sql:
    """Check whether the text contains a non-whitespace character."""
    return f"({text} RLIKE r'{NOT_SPACE}')"


def digest(text: Sql) -> Sql:
    """Hash the text to a 128-bit join key, to avoid shuffling the text itself."""
    return f"unhex(left(sha2({text}, 256), 32))"


def pack_documents(docs: DataFrame, /, *columns: str, **exprs: Sql) -> DataFrame:
    """Pack each row into a `doc` struct alongside working columns, avoiding collisions with the caller's columns."""
    return select_columns(docs, *columns, doc="struct(*)", **exprs)


def unpack_documents(packed_df: DataFrame, new_text: Sql | None = None) -> DataFrame:
    """Unpack the `doc` struct into its original columns. A non-null `new_text` replaces `text` and updates `n_chars`."""
    if new_text is None:
        return packed_df.select("doc.*")
    doc_schema = packed_df.schema["doc"].dataType
    text = F.col("new_text")
    updated_doc = F.col("doc").withField("text", text)
    if "n_chars" in doc_schema.names:
        updated_doc = updated_doc.withField(
            "n_chars", F.length(text).cast(doc_schema["n_chars"].dataType)
        )
    new_text_df = select_columns(packed_df, "doc", new_text=new_text)
    return new_text_df.select(
        F.when(text.isNull(), F.col("doc")).otherwise(updated_doc).alias("doc")
    ).select("doc.*")
