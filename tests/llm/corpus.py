"""Small test corpora and pure-Python reference implementations. All text is synthetic."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.operators.frames import create_literal_df

# Names that collide with the operators' internal columns, plus one that requires quoting.
CONFLICTING_COLUMNS = """doc identity lines line number place words size digest owner copies root group key_0 serial weight
    lot taken epochs cut kept dropped remaining new_text ids score _key _key_hash _parent _range odd.name""".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "Ünï\u00a0cödé 建設 😀\u2028x\x00y\x1cz \x85",
]
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create documents from (doc_id, text) or (doc_id, text, lang, source) tuples, adding `CONFLICTING_COLUMNS`."""
    records = [
        (*(*row, "en", "web")[:4], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    docs = create_literal_df(
        spark,
        records,
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
    )
    return docs.repartition(partitions).select(
        "*", *(F.lit(f"my {name}").alias(name) for name in CONFLICTING_COLUMNS)
    )


def random_text(
    rng: random.Random, n_words: int, letters: tuple[int, int] = (3, 7)
) -> str:
    """Generate a string of random lowercase words."""
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(*letters)))
        for _ in range(n_words)
    )


def mutate_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return `text` with random word substitutions, deletions and insertions."""
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = random_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = split_words((text or "").translate(_LOWER))
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def edit_distance(one: str, other: str) -> int:
    row = list(range(len(other) + 1))
    for i, left_char in enumerate(one, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(other):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples, optionally selecting only `columns`."""
    rows = df.select(*columns or "*").collect()
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def assert_columns_unchanged(result: DataFrame, docs: DataFrame) -> None:
    assert result.dtypes == docs.dtypes
    for row in result.collect():
        assert row[5:] == tuple(f"my {name}" for name in CONFLICTING_COLUMNS)
        assert row.n_chars == (None if row.text is None else len(row.text))
