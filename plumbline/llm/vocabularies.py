"""Readers for byte-level BPE tokenizer files, and the BPE merge algorithm."""

from __future__ import annotations

import base64
import heapq
import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path


@dataclass(frozen=True)
class MergeList:
    """Merge ranks by token pair, and the special strings that always encode as a single token."""

    ranks: dict[tuple[bytes, bytes], int]
    specials: tuple[str, ...] = ()


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of `name` in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a token-to-ID mapping from a rank file with one base64-encoded token and its rank per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def read_merge_list(path: str | Path) -> MergeList:
    """Read the merges from a tokenizer JSON file. Raise ValueError unless it is plain byte-level BPE."""
    config = json.loads(Path(path).read_bytes())
    model = config["model"]
    splitter = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = [
        splitter.get("type") != "ByteLevel"
        or splitter.get("add_prefix_space")
        or not splitter.get("use_regex", True),
        config["normalizer"],
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in added_tokens
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if any(unsupported_options):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    # The file stores printable bytes as themselves and maps the other bytes to code points starting at U+0100.
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(remapped_bytes, start=0x100))
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    byte_pairs = (
        tuple(token.translate(byte_decoder).encode("latin-1") for token in pair)
        for pair in pairs
    )
    return MergeList(
        {pair: rank for rank, pair in enumerate(byte_pairs)},
        tuple(token["content"] for token in added_tokens),
    )


def merge_bytes(
    word: bytes, get_rank: Callable[[tuple[bytes, bytes]], int | None]
) -> list[bytes]:
    """Tokenize a word by merging the leftmost lowest-ranked pair until no ranked pair remains. Runs in O(n log n)."""
    tokens = [word[index : index + 1] for index in range(len(word))]
    previous = list(range(-1, len(word)))
    heap: list[tuple[int, int, int]] = []

    def push_candidate(start: int) -> None:
        middle = start + len(tokens[start])
        if (
            middle < len(word)
            and (rank := get_rank((tokens[start], tokens[middle]))) is not None
        ):
            heapq.heappush(heap, (rank, start, middle + len(tokens[middle])))

    for start in range(len(word) - 1):
        push_candidate(start)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = start + len(tokens[start])
        if start < middle < end == middle + len(tokens[middle]):
            tokens[start], tokens[middle], previous[end] = word[start:end], b"", start
            push_candidate(start)
            if start:
                push_candidate(previous[start])
    return [token for token in tokens if token]
