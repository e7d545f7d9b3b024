"""Convert texts to sets of word shingles, each represented by a 64-bit hash."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from plumbline.llm.batches import mix64, lengths_to_offsets


def shingle_sets(texts: pa.Array, width: int) -> pa.ListArray:
    """Return the distinct hashes of each non-null text's `width`-word shingles, after ASCII lowercasing.

    A text with fewer than `width` words produces a single shingle of all its words. A text without words has none.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    n_words = np.diff(lengths_to_offsets(is_word)[tokens.offsets.to_numpy()])
    words = pc.dictionary_encode(tokens.values.cast(pa.binary()))
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )

    # Zero-pad each text so that shingles never span two texts and a short text still fills one shingle.
    starts = lengths_to_offsets(n_words + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    positions = np.arange(n_words.sum()) + np.repeat(
        width * np.arange(len(texts)), n_words
    )
    padded[positions] = hashes[words.indices.to_numpy()[is_word]]
    shingles = np.zeros(starts[-1], np.uint64)
    for offset in range(width):
        shingles = mix64(shingles + padded[offset : offset + len(shingles)])

    counts = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
    sets = [
        _distinct(shingles[start : start + count])
        for start, count in zip(starts, counts)
    ]
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(shingle_set) for shingle_set in sets]),
        np.concatenate(sets).view(np.int64),
    )


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
