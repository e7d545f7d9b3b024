"""Count tokens without materialising them, by running a vectorised transducer over chunks of text.

A chunk's state map gives the exit state and token count for each candidate entry state. Maps compose associatively,
so a prefix scan of logarithmic depth gives the cumulative count at the end of every chunk. Longer texts therefore
need more vector lanes rather than more sequential steps. No shuffle is required.
"""

from __future__ import annotations

import re
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plumbline.llm.batches import (
    Blocks,
    code_points,
    map_arrow_blocks,
    lengths_to_offsets,
)
from plumbline.llm.transducer import END, NOTHING, SPECIAL, CountingRules, Transducer
from plumbline.llm.vocabularies import MergeList

CHUNK = 128
# The state resets at word boundaries, so a lookback of this length nearly always predicts a chunk's entry state.
RUN_UP = 24
LANES = 8192
# The cache of compiled transitions is cleared when it exceeds this many entries (about 200 MB).
REMEMBERED_TRANSITIONS = 900_000

# Cached per Python worker so that later tasks of the same job reuse the compiled transitions.
_worker_counter: dict[str, TokenCounter] = {}


def count_tokens(docs: DataFrame, merges: MergeList) -> DataFrame:
    """Return one row per input row, with `doc_id` and the `n_bytes` and `n_tokens` of its full text.

    A special token in the text counts as one token, and no special tokens are added. Null or empty text has zero
    bytes and tokens. Duplicate rows are preserved, other columns are ignored, and empty input returns an empty
    result. Only the merge list is broadcast.
    """
    broadcast_merges = docs.sparkSession.sparkContext.broadcast(merges)
    job = uuid.uuid4().hex

    def count_partition(blocks: Blocks) -> Blocks:
        counter = _get_worker_counter(job, broadcast_merges.value)
        for block in blocks:
            yield block.drop_columns("text").append_column(
                "n_tokens", counter.count(block["text"].to_pylist())
            )

    text_expr = "coalesce(text, '')"
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        f"bigint(octet_length({text_expr})) AS n_bytes",
        f"{text_expr} AS text",
    )
    return map_arrow_blocks(
        texts, count_partition, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )


class TokenCounter:
    """Counts tokens for a batch of texts as a single stream of chunks, with each text starting a new chunk."""

    def __init__(self, merges: MergeList):
        self._machine = Transducer(CountingRules(merges))
        longest_first = sorted(merges.specials, key=len, reverse=True)
        self._specials = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")

    def count(self, texts: list[str]) -> pa.Array:
        chunk_offsets = lengths_to_offsets(
            np.array([len(text) // CHUNK + 1 for text in texts])
        )
        chunks = np.full((chunk_offsets[-1], CHUNK), END, np.int32)
        for text, start in zip(texts, chunk_offsets):
            symbols = chunks[start:].reshape(-1)
            symbols[: len(text)] = code_points(text)
            for special in self._specials.finditer(text):
                symbols[special.start() : special.end()] = NOTHING
                symbols[special.start()] = SPECIAL

        totals = np.zeros(len(chunks) + 1, np.int64)
        state = 0
        for start in range(0, len(chunks), LANES):
            if self._machine.transitions > REMEMBERED_TRANSITIONS:
                state = self._machine.restart(state)
            cumulative_counts, state = self._scan(chunks[start : start + LANES], state)
            totals[start + 1 : start + 1 + LANES] = totals[start] + cumulative_counts
        return pa.array(np.diff(totals[chunk_offsets]))

    def _scan(self, chunks: np.ndarray, state: int) -> tuple[np.ndarray, int]:
        """Return the cumulative token count at the end of each chunk and the final state, starting from `state`.

        Uses pointer doubling. After k rounds, `jumps` and `jump_counts` hold the maps composed over 2 ** k chunks,
        and `path` holds the actual entries of the first 2 ** k chunks. Each round applies the maps to double both.
        """
        entries, exits, counts = self._state_maps(chunks, state)
        jumps = np.minimum(
            np.searchsorted(entries, _pack_entry((entries >> 32) + 1, exits)),
            len(entries) - 1,
        )
        jump_counts = counts
        path = np.zeros(1, np.int64)
        prefix_counts = np.zeros(1, np.int64)
        while len(path) < len(chunks):
            path, prefix_counts = np.append(path, jumps[path]), np.append(
                prefix_counts, prefix_counts + jump_counts[path]
            )
            jumps, jump_counts = jumps[jumps], jump_counts + jump_counts[jumps]
        path = path[: len(chunks)]
        prefix_counts = prefix_counts[: len(chunks)]
        return prefix_counts + counts[path], int(exits[path[-1]])

    def _state_maps(
        self, chunks: np.ndarray, state: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted, packed (chunk, entry state) pairs with their exit states and token counts.

        Each map starts with the predicted entry state and grows until it covers every exit state of the previous map.
        """
        predicted_states, _ = self._machine.run(
            np.zeros(len(chunks) - 1, np.int64), chunks[:-1, -RUN_UP:]
        )
        pending = _pack_entry(
            np.arange(len(chunks)), np.append(state, predicted_states)
        )
        entries = exits = counts = np.zeros(0, np.int64)
        while len(pending):
            chunk_ids = pending >> 32
            batches = np.split(pending, range(LANES, len(pending), LANES))
            new_exits, new_counts = np.hstack(
                [
                    self._machine.run(batch & 0xFFFFFFFF, chunks[batch >> 32])
                    for batch in batches
                ]
            )
            entries = np.append(entries, pending)
            exits = np.append(exits, new_exits)
            counts = np.append(counts, new_counts)
            pending = np.setdiff1d(
                _pack_entry(chunk_ids + 1, new_exits)[chunk_ids + 1 < len(chunks)],
                entries,
            )
            if len(pending):
                pending = np.setdiff1d(
                    _propagate_missed_states(pending, predicted_states), entries
                )
        order = np.argsort(entries)
        return entries[order], exits[order], counts[order]


def _pack_entry(chunk_ids: np.ndarray, states: np.ndarray) -> np.ndarray:
    return chunk_ids << 32 | states


def _propagate_missed_states(
    wanted: np.ndarray, predicted_states: np.ndarray
) -> np.ndarray:
    """Propagate each missed entry state to all chunks with the same predicted state.

    In a long periodic word the same misprediction repeats across chunks, and fixing one at a time would be sequential.
    """
    misses = np.unique(
        predicted_states[(wanted >> 32) - 1] << 32 | wanted & 0xFFFFFFFF
    ).tolist()
    return np.concatenate(
        [
            _pack_entry(
                np.flatnonzero(predicted_states == miss >> 32) + 1, miss & 0xFFFFFFFF
            )
            for miss in misses
        ]
    )


def _get_worker_counter(job: str, merges: MergeList) -> TokenCounter:
    if job not in _worker_counter:
        _worker_counter.clear()
        _worker_counter[job] = TokenCounter(merges)
    return _worker_counter[job]
