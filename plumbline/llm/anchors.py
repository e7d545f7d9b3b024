"""Anchor-based blocking keys for finding long lines that share a whole segment.

Probing every feasible length and shift needs a number of keys that is cubic in the allowed edits. Long lines are
therefore keyed by length class and zone (a range of segments), and each segment by an anchor: a substring selected
by content alone, so that adjacent shifts usually select the same one (Groot Koerkamp and Pibiri, "The
mod-minimizer", WABI 2024). An unedited segment has the same anchor in both lines, so no near-duplicate is missed.

Chance anchor collisions grow with the corpus. To filter them, a key's low bits (the marker bits) fingerprint the
characters around the anchor and record whether it lies in one of the line's own segments. Two lines become
candidates only if these bits are consistent with one containing a whole segment of the other.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plumbline.llm.batches import mix64, expand_ranges, lengths_to_offsets
from plumbline.llm.edit_distance import EditTolerance

# Number of positions in a segment where its anchor can start. Higher values give fewer keys but more collisions.
ANCHOR_POSITIONS = 5
# An anchor with more postings than this in one run is hot: its postings are not gathered for filtering, and all its
# lines become candidates.
HOT_KEY_POSTINGS = 2**8

# Key layout, from the lowest bit: role, a few bits per context character around the anchor, anchor hash.
_REACH = ANCHOR_POSITIONS - 1
_ROLE_BITS = 3
_CHARACTER_BITS = 3
_SIDE_BITS = _REACH * _CHARACTER_BITS
_ROLE = np.uint64(2**_ROLE_BITS - 1)
_MARKS = np.uint64(2 ** (_ROLE_BITS + 2 * _SIDE_BITS) - 1)
# Lower role values give the anchor's position in one of the line's own segments.
_PROBE = ANCHOR_POSITIONS
_HOT = ANCHOR_POSITIONS + 1
# A segment has at most 100 characters.
_POSITION_BITS = 7


class Anchors:
    """Join key generator for lines of at least `min_chars` characters, whose edit limit depends on their length."""

    def __init__(self, tolerance: EditTolerance, min_chars: int):
        self.tolerance = tolerance
        self.bounds = [min_chars]
        # Each length class is wider than its edit limit, so near-duplicates fall in the same or adjacent classes.
        while (last_bound := self.bounds[-1]) < 2**31:
            self.bounds.append(
                last_bound + max(last_bound // 4, int(tolerance.edits(last_bound))) + 1
            )

    def lengths(self, class_index: int) -> tuple[int, int]:
        """Return the inclusive length range covering this class's lines and their longer near-duplicates."""
        max_length = self.bounds[class_index + 1] - 1
        return self.bounds[class_index], max_length + int(
            self.tolerance.edits(max_length)
        )

    def keys(
        self, lines: Sequence[str] | pa.Array, classes: range, marked: bool = False
    ) -> pa.ListArray:
        """Return each line's keys for these length classes. `marked` keeps the marker bits for `sharing_a_segment`."""
        lines = (lines if isinstance(lines, pa.Array) else pa.array(lines)).cast(
            pa.large_string()
        )
        lengths = pc.utf8_length(lines).to_numpy()
        class_results = [
            (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))
        ]
        for class_index in classes:
            min_length, max_length = self.lengths(class_index)
            if len(
                line_indices := np.flatnonzero(
                    (min_length <= lengths) & (lengths <= max_length)
                )
            ):
                rows, counts, keys = self._class_keys(
                    lines.take(line_indices), lengths[line_indices], min_length
                )
                class_results.append(
                    (line_indices[rows], counts, keys if marked else keys & ~_MARKS)
                )
        rows, counts, keys = map(np.concatenate, zip(*class_results))
        if (np.diff(rows) < 0).any():
            order = np.argsort(rows)
            keys = keys[expand_ranges(lengths_to_offsets(counts)[order], counts[order])]
        keys_per_line = np.bincount(rows, counts, len(lines)).astype(np.int64)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(keys_per_line), keys.view(np.int64)
        )

    def _class_keys(
        self, lines: pa.Array, lengths: np.ndarray, min_length: int
    ) -> tuple[np.ndarray, ...]:
        """Return each zone's line index and key count, and the keys of all possible near-duplicate segments."""
        width = 100 * min_length // (self.tolerance.percent * min_length + 100)
        num_positions = min(ANCHOR_POSITIONS, width // 3 + 1)
        segments_per_zone = max(int(self.tolerance.edits(min_length)) // 6, 1)
        max_edits = self.tolerance.edits(lengths)
        num_zones = max_edits // segments_per_zone + 1
        row = np.repeat(np.arange(len(lines)), num_zones)
        zone = expand_ranges(np.zeros_like(num_zones), num_zones)
        # At least one unedited segment has no more edits than segments before it, and likewise after it.
        first_seg = zone * segments_per_zone
        last_seg = np.minimum((zone + 1) * segments_per_zone - 1, max_edits[row])
        min_start = first_seg * width - np.minimum(
            first_seg, max_edits[row] - first_seg
        )
        max_start = np.minimum(last_seg * width + last_seg, lengths[row] - width)

        characters = _last_bytes(lines)
        anchor_size = width - num_positions + 1
        positions = _anchor_positions(characters, width, num_positions)
        changes = np.flatnonzero(np.append(True, positions[1:] + 1 != positions[:-1]))
        anchor_starts = changes + positions[changes]
        line_offsets = lengths_to_offsets(lengths)[row]
        begin, end = (
            np.searchsorted(changes, line_offsets + bound, "right")
            for bound in (min_start, max_start)
        )
        counts = end - begin + 1
        anchors = _content_hashes(
            characters, anchor_starts, anchor_size
        ) & ~_MARKS | np.uint64(_PROBE)
        if num_positions == ANCHOR_POSITIONS:
            anchors |= (
                _context_bits(characters, anchor_starts, anchor_size) << _ROLE_BITS
            )
        keys = anchors.take(expand_ranges(begin - 1, counts))
        keys += np.repeat(
            mix64((min_length << 16 | zone).view(np.uint64)) & ~_MARKS, counts
        )

        num_segs = last_seg - first_seg + 1
        seg_starts = (
            np.repeat(line_offsets, num_segs)
            + expand_ranges(first_seg, num_segs) * width
        )
        key_indices = np.repeat(
            lengths_to_offsets(counts)[:-1] - begin, num_segs
        ) + np.searchsorted(changes, seg_starts, "right")
        keys[key_indices] = keys[key_indices] & ~_ROLE | positions[seg_starts]
        return row, counts, keys


def without_hot_anchors(postings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split postings into those to gather, sorted by anchor, and those of hot anchors.

    One sentinel posting per hot anchor stays in the first set, so that its postings from other runs count as hot too.
    """
    postings = _order_by_anchor(postings)
    anchors = postings[0] & ~_MARKS
    if not (anchors[HOT_KEY_POSTINGS:] == anchors[:-HOT_KEY_POSTINGS]).any():
        return postings, postings[:, :0]
    starts, sizes = _find_runs(anchors)
    is_hot = np.repeat(sizes > HOT_KEY_POSTINGS, sizes)
    sentinels = starts[sizes > HOT_KEY_POSTINGS]
    hot_postings = np.stack([anchors[is_hot], postings[1, is_hot]])
    postings[0, sentinels], is_hot[sentinels] = (
        anchors[sentinels] | np.uint64(_HOT),
        False,
    )
    return postings.compress(~is_hot, axis=1), hot_postings


def sharing_a_segment(postings: np.ndarray) -> np.ndarray:
    """Filter gathered postings to lines that may share a segment, re-keyed by candidate group ID.

    The ID is a hash of the group's members, so the many segments that near-duplicates share collapse into one group.
    """
    keys, owners = _order_by_anchor(postings)
    same_anchor = keys[1:] ^ keys[:-1] <= _MARKS
    shared_indices = np.flatnonzero(
        np.append(same_anchor, False) | np.append(False, same_anchor)
    )
    keys = keys[shared_indices]
    owners = owners[shared_indices]
    roles, (starts, sizes) = 1 << (keys & _ROLE).astype(np.uint8), _find_runs(
        keys & ~_MARKS
    )
    anchor_roles = np.repeat(np.bitwise_or.reduceat(roles, starts), sizes)
    is_hot = anchor_roles & 1 << _HOT > 0
    is_candidate = np.zeros(len(keys), bool)
    for position in range(ANCHOR_POSITIONS):
        rows = np.flatnonzero((anchor_roles & 1 << position > 0) & ~is_hot)
        context_mask = np.uint64(
            2**_SIDE_BITS - 1 << _ROLE_BITS + (_REACH - position) * _CHARACTER_BITS
        )
        segment_keys = keys[rows] & (~_MARKS | context_mask)
        order = np.argsort(segment_keys)
        rows, (starts, sizes) = rows[order], _find_runs(segment_keys[order])
        is_match = np.bitwise_or.reduceat(roles[rows], starts) & 1 << position > 0
        is_match &= np.minimum.reduceat(owners[rows], starts) != np.maximum.reduceat(
            owners[rows], starts
        )
        is_candidate[rows[np.repeat(is_match, sizes)]] = True
    starts, sizes = _find_runs(keys[is_candidate] & ~_MARKS)
    group_ids = np.add.reduceat(mix64(mix64(~owners[is_candidate])), starts)
    return np.hstack(
        [
            np.stack([np.repeat(group_ids, sizes), owners[is_candidate]]),
            np.stack([keys[is_hot] & ~_MARKS, owners[is_hot]]),
        ]
    )


def _order_by_anchor(postings: np.ndarray) -> np.ndarray:
    """Sort postings by anchor. Indices are packed into the marker bits, as `sort` is much faster than `argsort`."""
    if postings.shape[1] > _MARKS:
        return postings.take(np.argsort(postings[0]), axis=1)
    packed = postings[0] & ~_MARKS | np.arange(postings.shape[1], dtype=np.uint64)
    packed.sort()
    packed &= _MARKS
    return postings.take(packed.view(np.int64), axis=1)


def _find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts = np.flatnonzero(np.diff(values, prepend=~values[:1]))
    return starts, np.diff(starts, append=len(values))


def _last_bytes(lines: pa.LargeStringArray) -> np.ndarray:
    """Return the last UTF-8 byte of each character, zero-padded so that a 64-bit word can be read from any of them."""
    _, offsets, data = lines.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [lines.offset, lines.offset + len(lines)]
    ]
    padded = np.concatenate(
        [np.frombuffer(data, np.uint8)[start:end], np.zeros(17, np.uint8)]
    )
    return padded[:-1][padded[1:] & 0xC0 != 0x80]


def _anchor_positions(
    characters: np.ndarray, width: int, num_positions: int
) -> np.ndarray:
    """Return each `width`-character window's anchor position: its min-hash n-gram's offset modulo `num_positions`."""
    ngram_size = min((width - 2) % num_positions + 3, width)
    num_ngrams = len(characters) - 8 - ngram_size + 1
    min_hashes = np.zeros(num_ngrams, np.uint16)
    for offset in range(ngram_size):
        min_hashes += characters[offset : offset + num_ngrams]
        min_hashes *= np.uint16(0x9E37)
    min_hashes &= ~np.uint16(2**_POSITION_BITS - 1)
    span = 1
    while step := min(span, width - ngram_size + 1 - span):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:] + np.uint16(step))
        span = span + step
    positions = min_hashes.astype(np.uint8) & 2**_POSITION_BITS - 1
    return positions - positions // num_positions * num_positions


def _content_hashes(
    characters: np.ndarray, starts: np.ndarray, size: int
) -> np.ndarray:
    """Hash the `size` characters at each start index, reading eight at a time."""
    words = np.ndarray(len(characters) - 7, "<u8", characters, strides=1)
    hashes = np.uint64(0)
    for offset in range(0, size, 8):
        hashes = mix64(
            hashes
            + (
                words[offset:][starts]
                & np.uint64(2 ** min(8 * (size - offset), 64) - 1)
            )
        )
    return mix64(hashes)


def _context_bits(characters: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Pack short hashes of the `_REACH` characters on each side of each anchor, the first in the lowest bits."""
    char_hashes = np.concatenate(
        [
            np.zeros(_REACH, np.uint16),
            characters * np.uint8(0x9D) >> 8 - _CHARACTER_BITS,
        ]
    )
    contexts = sum(
        char_hashes[offset : offset - _REACH] << offset * _CHARACTER_BITS
        for offset in range(_REACH)
    )
    return (
        contexts.take(starts)
        | contexts[_REACH + size :].take(starts).astype(np.uint32) << _SIDE_BITS
    )
