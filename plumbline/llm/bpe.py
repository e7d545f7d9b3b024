"""Byte-level BPE encoding and decoding as DuckDB queries inside each Spark partition, with no shuffle.

Text is pre-tokenized into words, and each word not yet cached for the partition is exploded into one row per byte.
A recursive query joins those rows to the merges table and merges each word's leftmost lowest-ranked pair until no
ranked pair remains. Decoding joins token IDs to their bytes and concatenates them in order.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession

from plumbline.llm.batches import Blocks, map_arrow_blocks, lengths_to_offsets
from plumbline.llm.characters import has_recent_unicode, mask_recent_unicode
from plumbline.llm.vocabularies import merge_bytes
from plumbline.operators.frames import select_columns

# Pre-tokenization pattern of the public byte-level vocabularies: contractions, letters, numbers, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The recursive query produces up to n * n / 2 rows for an n-byte word. Longer words use an equivalent heap-based merge.
MAX_QUERY_WORD_LENGTH = 250
ROWS_PER_QUERY = 3_000_000
WORD_CACHE_SIZE = 600_000

# Each row holds the token at bytes [start, stop) of a word and the next token, which ends at `reach`. The selected
# pair's row is dropped and the adjacent rows are updated, so no iteration needs a sort. Each pair is packed into one
# integer that orders by rank, then by position.
MERGE_TO_FIXPOINT = """
WITH RECURSIVE tokens(word, start, stop, reach, id, next_id, rank, done) AS (
    SELECT word, start, start + 1, start + 2, id, next_id, rank, false
    FROM word_bytes LEFT JOIN merges USING (id, next_id)
    UNION ALL (
        WITH lowest AS (
            SELECT word, min((rank::BIGINT << 24) + (start << 16) + (stop << 8) + reach) AS pair
            FROM tokens WHERE rank IS NOT NULL GROUP BY word
        ), winners AS (
            SELECT word, (pair >> 24)::INT AS merged_id, ((pair >> 16) & 255)::INT AS pair_start,
                   ((pair >> 8) & 255)::INT AS seam, (pair & 255)::INT AS pair_stop
            FROM lowest
        ), contracted AS (
            SELECT word, if(start = seam, pair_start, start) AS start, stop,
                   if(stop = pair_start, pair_stop, reach) AS reach, if(start = seam, merged_id, id) AS id,
                   if(stop = pair_start, merged_id, next_id) AS next_id, merged_id IS NULL AS done
            FROM tokens LEFT JOIN winners USING (word)
            WHERE NOT tokens.done AND tokens.start IS DISTINCT FROM pair_start
        )
        SELECT word, start, stop, reach, id, next_id, rank, done FROM contracted LEFT JOIN merges USING (id, next_id)
    )
)
SELECT word, id FROM tokens WHERE done ORDER BY word, start
"""

# A token may not be valid UTF-8, so its bytes are concatenated as hex strings.
JOIN_TOKEN_BYTES = """
WITH placed AS (
    SELECT number, unnest(ids) AS id, generate_subscripts(ids, 1)::INT AS place FROM sequences
), joined AS (
    SELECT number, string_agg(digits, '' ORDER BY place) AS digits, count(*) AS known
    FROM placed JOIN vocabulary USING (id) GROUP BY number
)
SELECT if(coalesce(known, 0) = len(ids), unhex(coalesce(digits, '')), NULL) AS decoded
FROM sequences LEFT JOIN joined USING (number) ORDER BY number
"""


class BytePairCodec:
    """BPE encoder and decoder for one vocabulary. Only the vocabulary is broadcast. There are no special tokens."""

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ):
        self._ranks = spark.sparkContext.broadcast(dict(ranks))
        self._pattern = pattern

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize each document's full text, returning `doc_id` and `ids` for every input row.

        Null or empty text yields no tokens. Duplicate rows are preserved, other columns are ignored, and empty input
        gives an empty result.
        """
        return map_arrow_blocks(
            _select_texts(docs), self._encode_partition, "doc_id bigint, ids array<int>"
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode token IDs to bytes, returning `doc_id`, `ids` and `decoded` for every input row.

        `decoded` is null if `ids` is null or contains a value that is not in the vocabulary.
        """
        ids_df = select_columns(
            encoded_df, doc_id="bigint(doc_id)", ids="cast(ids AS array<int>)"
        )
        return map_arrow_blocks(
            ids_df,
            self._decode_partition,
            "doc_id bigint, ids array<int>, decoded binary",
        )

    def round_trip(
        self,
        docs: DataFrame,
        func: Callable[[pa.RecordBatch], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Apply `func` to each block of `decode(encode(docs))`, in a single pass through one Python worker."""

        def round_trip_partition(blocks: Blocks) -> Blocks:
            return map(func, self._decode_partition(self._encode_partition(blocks)))

        return map_arrow_blocks(_select_texts(docs), round_trip_partition, schema)

    def _encode_partition(self, blocks: Blocks) -> Blocks:
        with _database() as database:
            encoder = _Encoder(database, self._ranks.value, self._pattern)
            for block in blocks:
                yield pa.record_batch(
                    {"doc_id": block["doc_id"], "ids": encoder.ids_of(block["text"])}
                )

    def _decode_partition(self, blocks: Blocks) -> Blocks:
        with _database() as database:
            decoder = _Decoder(database, self._ranks.value)
            for block in blocks:
                yield block.append_column("decoded", decoder.bytes_of(block["ids"]))


def _select_texts(docs: DataFrame) -> DataFrame:
    return select_columns(docs, doc_id="bigint(doc_id)", text="coalesce(text, '')")


def _database() -> duckdb.DuckDBPyConnection:
    """Open a single-threaded DuckDB connection, since each Spark task gets one core.

    Join reordering is disabled because the cardinality of a recursive CTE cannot be estimated.
    """
    database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
    return database.execute(
        "SET disabled_optimizers = 'join_order,build_side_probe_side'"
    )


class _Encoder:
    """Per-partition encoder that holds the merges table and a cache of encoded words."""

    def __init__(
        self, database: duckdb.DuckDBPyConnection, ranks: dict[bytes, int], pattern: str
    ):
        self._database = database
        self._ranks = ranks
        self._splitter = regex.compile(pattern)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        splits = (
            (token[:i], token[i:], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
        )
        merges = [
            (ranks[left], ranks[right], rank)
            for left, right, rank in splits
            if left in ranks and right in ranks
        ]
        columns = np.array(merges, np.int32).reshape(-1, 3).T
        database.from_arrow(pa.table(list(columns), ["id", "next_id", "rank"])).create(
            "merges"
        )
        # Seed the cache so that a word in the vocabulary encodes to its own token, even if no merges produce it.
        self._words = pa.array(ranks, pa.binary())
        self._word_ids = pa.array(
            [[rank] for rank in ranks.values()], pa.list_(pa.int32())
        )

    def ids_of(self, texts: pa.Array) -> pa.ListArray:
        pretokenized = list(
            map(self._split, texts.to_pylist(), has_recent_unicode(texts))
        )
        words = pa.array(pretokenized, pa.list_(pa.binary()))
        dict_encoded = pc.dictionary_encode(words.values)
        ids_per_word = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(words.offsets), ids_per_word.values
        )

    def _split(self, text: str, needs_masking: bool) -> list[str]:
        if needs_masking:
            return [
                text[match.start() : match.end()]
                for match in self._splitter.finditer(mask_recent_unicode(text))
            ]
        return self._splitter.findall(text, concurrent=False)

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Return the token IDs of each word, using the cache where possible. `words` must be distinct."""
        if len(self._words) > WORD_CACHE_SIZE:
            self._words, self._word_ids = (
                self._words[: len(self._ranks)],
                self._word_ids[: len(self._ranks)],
            )
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        slots = np.full(len(words), -1)
        slots[input_indices[input_indices >= 0]] = np.flatnonzero(input_indices >= 0)
        is_short = pc.binary_length(words).to_numpy() <= MAX_QUERY_WORD_LENGTH
        short_misses = np.flatnonzero((slots < 0) & is_short)
        long_misses = np.flatnonzero((slots < 0) & ~is_short)
        slots[np.concatenate([short_misses, long_misses])] = len(
            self._words
        ) + np.arange(len(short_misses) + len(long_misses))

        new_words = words.take(short_misses)
        batch_ids = (
            np.cumsum(pc.binary_length(new_words).to_numpy() ** 2 // 2)
            // ROWS_PER_QUERY
        )
        merged = [
            self._merge(new_words.filter(batch_ids == batch_id))
            for batch_id in np.unique(batch_ids)
        ]
        self._words = pa.concat_arrays([self._words, new_words])
        self._word_ids = pa.concat_arrays([self._word_ids, *merged])
        long_word_ids = pa.array(
            map(self._merge_long, words.take(long_misses).to_pylist()),
            self._word_ids.type,
        )
        return pa.concat_arrays([self._word_ids, long_word_ids]).take(slots)

    def _merge(self, words: pa.Array) -> pa.ListArray:
        lengths = pc.binary_length(words).to_numpy()
        offsets = lengths_to_offsets(lengths)
        word_indices = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
        ids = self._byte_ids[np.frombuffer(b"".join(words.to_pylist()), np.uint8)]
        next_ids = np.roll(ids, -1)
        next_ids[offsets[1:] - 1] = -1
        start = (np.arange(len(ids)) - offsets[word_indices]).astype(np.int32)
        self._database.register(
            "word_bytes",
            pa.table(
                {"word": word_indices, "start": start, "id": ids, "next_id": next_ids}
            ),
        )
        tokens = self._database.execute(MERGE_TO_FIXPOINT).fetchnumpy()
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(tokens["word"], minlength=len(words))),
            tokens["id"],
        )

    def _merge_long(self, word: bytes) -> list[int]:
        return [
            self._ranks[token]
            for token in merge_bytes(
                word, lambda pair: self._ranks.get(pair[0] + pair[1])
            )
        ]


class _Decoder:
    """Per-partition decoder that holds the lookup table from token ID to bytes."""

    def __init__(self, database: duckdb.DuckDBPyConnection, ranks: dict[bytes, int]):
        self._database = database
        tokens = {
            "id": pa.array(ranks.values(), pa.int32()),
            "digits": [token.hex() for token in ranks],
        }
        database.from_arrow(pa.table(tokens)).create("vocabulary")

    def bytes_of(self, ids: pa.Array) -> pa.Array:
        self._database.register(
            "sequences",
            pa.table({"number": np.arange(len(ids), dtype=np.int32), "ids": ids}),
        )
        return (
            self._database.sql(JOIN_TOKEN_BYTES)
            .to_arrow_table()["decoded"]
            .combine_chunks()
        )
