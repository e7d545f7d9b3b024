"""Join keys for matching lines within a bounded edit distance (Li et al., "Pass-Join", VLDB 2012).

If a line is split into `max_edits + 1` segments, at least one appears unchanged in any line within `max_edits` edits.
Each segment is indexed by its content, segment number and line length. A line probes the index with the substrings
that could match a segment, for its own length and each shorter length within the edit threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike

from plumbline.llm.batches import code_points, mix64, lengths_to_offsets

# (probe line length minus indexed line length, segment number, segment shift)
Probe = tuple[int, int, int]


class Segmentation:
    """Generates index and probe keys for joining lines of at least `min_chars` characters.

    Keys can be generated for any substring of such a line, even an empty one. Only strings with equal `salts` match.
    """

    def __init__(self, max_edits: int, min_chars: int):
        if not 0 <= max_edits < min_chars:
            raise ValueError(
                "a line must be long enough to be cut into one more segment than edits are allowed"
            )
        self.max_edits = max_edits
        self.min_chars = min_chars
        # At least one unchanged segment has no more edits than segments on each side, which bounds the shift.
        self.probes = [
            (length_diff, segment_idx, shift)
            for length_diff in range(max_edits + 1)
            for segment_idx in range(max_edits + 1)
            for shift in range(-segment_idx, segment_idx + 1)
            if abs(length_diff - shift) <= max_edits - segment_idx
        ]

    def index_keys(self, lines: list[str], salts: ArrayLike = 0) -> np.ndarray:
        """Return a key matrix with one row per line and one column per segment."""
        return self._keys(
            lines,
            salts,
            [(0, segment_idx, 0) for segment_idx in range(self.max_edits + 1)],
        )

    def probe_keys(self, lines: list[str], salts: ArrayLike = 0) -> pa.ListArray:
        """Return the distinct probe keys for each line, including its own index keys."""
        keys = np.sort(self._keys(lines, salts, self.probes))
        is_distinct = np.diff(keys, prepend=~keys[:, :1]) != 0
        return pa.ListArray.from_arrays(
            lengths_to_offsets(is_distinct.sum(axis=1)), keys[is_distinct]
        )

    def places_of(
        self, keys: np.ndarray, lines: list[str], salts: ArrayLike = 0
    ) -> tuple[np.ndarray, ...]:
        """Return the line index, start and end of each probe substring that matches its line's entry in `keys`."""
        lengths = np.array([len(line) for line in lines])
        start, end = self._bounds(lengths, self.probes)
        in_bounds = (0 <= start) & (start <= end) & (end <= lengths[:, None])
        is_match = in_bounds & (self._keys(lines, salts, self.probes) == keys[:, None])
        return np.nonzero(is_match)[0], start[is_match], end[is_match]

    def _bounds(self, lengths: np.ndarray, probes: list[Probe]) -> list[np.ndarray]:
        """Return each probe's start and end offsets: the segment's bounds in the indexed line, plus the shift."""
        length_diff, segment_idx, shift = np.array(probes).T
        indexed_length = lengths[:, None] - length_diff
        return [
            shift + indexed_length * bound // (self.max_edits + 1)
            for bound in (segment_idx, segment_idx + 1)
        ]

    def _keys(
        self, lines: list[str], salts: ArrayLike, probes: list[Probe]
    ) -> np.ndarray:
        """Return a key matrix with one row per line and one column per probe.

        A substring's hash is its first character plus the hashes of its character bigrams, so any substring can be
        hashed with one subtraction from a prefix sum over the lines.
        """
        length_diff, segment_idx, _ = np.array(probes).T
        lengths = np.array([len(line) for line in lines])
        chars = code_points("".join(lines) or "\n").astype(np.uint64)
        prefix_sums = np.cumsum(mix64(mix64(np.roll(chars, 1)) + chars))

        start, end = (
            lengths_to_offsets(lengths)[:-1, None] + bound
            for bound in self._bounds(lengths, probes)
        )
        content_hash = (
            chars.take(start, mode="clip")
            + prefix_sums.take(end - 1, mode="clip")
            - prefix_sums.take(start, mode="clip")
        )
        segment_tag = (
            (lengths[:, None] - length_diff) << 16 | segment_idx
        ) + np.reshape(salts, (-1, 1))
        return mix64(
            mix64(content_hash * (start < end)) + segment_tag.view(np.uint64)
        ).view(np.int64)


def by_edits(
    block: pa.RecordBatch,
) -> Iterator[tuple[Segmentation, np.ndarray, pa.RecordBatch]]:
    """Group rows by non-null `edits` value and yield (segmentation, row indices, rows) for each group."""
    edits = block["edits"].fill_null(-1).to_numpy()
    for max_edits in np.unique(edits[edits >= 0]).tolist():
        row_indices = np.flatnonzero(edits == max_edits)
        yield Segmentation(max_edits, max_edits + 1), row_indices, block.take(
            row_indices
        )
