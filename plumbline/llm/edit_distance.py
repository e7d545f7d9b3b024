"""Check whether strings are within a bounded Levenshtein distance (insertions, deletions and substitutions)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from os.path import commonprefix

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from numpy.typing import ArrayLike

from plumbline.llm.batches import code_points, mix64, lengths_to_offsets

# One edit removes at most two character bigrams and adds at most two.
SKETCH_BITS_PER_EDIT = 4
COUNT_BINS = 32

_LANE_BITS = (8, 16, 32, 64, 128, 256, 512)
_COLUMNS_PER_STEP, _CELLS_PER_STEP = 128, 2**21
# At or above this edit limit, cheap bounds on the distance are worth trying first.
_MANY_EDITS = 63
# Number of consecutive matching characters needed to realign two lines after a mismatch.
_IN_STEP = 6
_TRIGRAM_BITS = 12


@dataclass(frozen=True)
class EditTolerance:
    """Near-duplicate threshold: the greater of `base` edits and `percent` percent of the shorter string's length."""

    base: int
    percent: int

    def __post_init__(self) -> None:
        if not 0 <= self.percent <= 50:
            raise ValueError(
                "the edits allowed must be between 0 and 50 percent of a line"
            )

    def edits(self, length: ArrayLike) -> np.ndarray:
        """Return the number of edits allowed when the shorter string has the given length."""
        return np.maximum(self.base, np.asarray(length, np.int64) * self.percent // 100)

    def shortest(self, edits: int) -> int:
        """Return the minimum length that allows `edits` edits, or an unreachable length if none does."""
        if edits <= self.base:
            return 0
        return -(-100 * edits // self.percent) if self.percent else 2**31


def within_edits(left: str, right: str, limit: int) -> bool:
    """Return whether the edit distance is at most `limit`.

    Uses Hyyrö's banded variant (2003) of Myers' bit-parallel algorithm. Only diagonals within `limit` of the main
    diagonal matter. They are stored as the bits of one integer, which slides down the longer string by one row per
    character of the shorter string. `vp` and `vn` mark cells with a vertical delta of +1 and -1, and `d0` marks
    cells with a diagonal delta of zero.
    """
    shorter, longer = sorted(_strip_common_affixes(left, right), key=len)
    distance = len(longer) - len(shorter)
    if distance > limit:
        return False
    band_mask = (2 << 2 * limit) - 1
    bottom_row_bit = 1 << 2 * limit
    last_diagonal_bit = 1 << limit + distance
    vn = (1 << limit) - 1
    vp = band_mask ^ vn
    # Maps each character to its match bitmask and the column as of when it last entered the band.
    match_masks: dict[str, tuple[int, int]] = {}
    for column in range(-limit, len(shorter)):
        next_char = longer[column + limit : column + limit + 1]
        mask, last_column = match_masks.get(next_char, (0, column))
        match_masks[next_char] = (mask >> column - last_column | bottom_row_bit, column)
        if column < 0:
            continue
        mask, last_column = match_masks.get(shorter[column], (0, column))
        eq = mask >> column - last_column
        d0 = ((((eq & vp) + vp) ^ vp) | eq | vn) & band_mask
        hp, hn = vn | ~(d0 | vp), d0 & vp
        vp = (hn | ~(d0 >> 1 | hp)) & band_mask
        vn = d0 >> 1 & hp
        distance += not d0 & last_diagonal_bit
        if distance > limit:
            return False
    return True


def pairs_within_edits(
    lines: Sequence[str],
    left_rows: np.ndarray,
    right_rows: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """Evaluate `within_edits` for many row pairs, batching pairs with similar band widths."""
    is_match = np.zeros(len(limits), bool)
    pending = np.ones(len(limits), bool)
    get_trigram_counts = lru_cache(2**8)(lambda row: _trigram_counts(lines[row]))
    for pair in np.flatnonzero(limits >= _MANY_EDITS):
        left = left_rows[pair]
        right = right_rows[pair]
        limit = int(limits[pair])
        # One edit removes at most three character trigrams and adds at most three.
        is_candidate = (
            np.abs(get_trigram_counts(left) - get_trigram_counts(right)).sum()
            <= 6 * limit
        )
        is_match[pair] = is_candidate and _upper_bound_within_limit(
            lines[left], lines[right], limit
        )
        pending[pair] = is_candidate and not is_match[pair]
    for width in _LANE_BITS:
        if (in_batch := pending & (limits < width - 1)).any():
            rows, pairs = np.unique(
                np.concatenate([left_rows[in_batch], right_rows[in_batch]]),
                return_inverse=True,
            )
            is_match[in_batch] = _within_edits_batched(
                [lines[row] for row in rows],
                pairs.reshape(2, -1),
                limits[in_batch],
                width,
            )
            pending &= ~in_batch
    for pair in np.flatnonzero(pending):
        is_match[pair] = within_edits(
            lines[left_rows[pair]], lines[right_rows[pair]], int(limits[pair])
        )
    return is_match


def _trigram_counts(line: str) -> np.ndarray:
    characters = code_points(line).astype(np.uint64)
    hashes = mix64(characters[:-2] << 42 | characters[1:-1] << 21 | characters[2:])
    return np.bincount(
        (mix64(hashes) >> 64 - _TRIGRAM_BITS).view(np.int64), minlength=2**_TRIGRAM_BITS
    )


def _upper_bound_within_limit(left: str, right: str, limit: int) -> bool:
    """Return whether a greedy alignment that replaces each mismatched span needs at most `limit` edits."""
    left = left + "\n" * _IN_STEP
    right = right + "\n" * _IN_STEP
    left_pos = 0
    right_pos = 0
    while limit >= 0:
        for step in (64, 16, 4, 1):
            while left_pos + step <= len(left) and right.startswith(
                left[left_pos : left_pos + step], right_pos
            ):
                left_pos = left_pos + step
                right_pos = right_pos + step
        if max(len(left) - left_pos, len(right) - right_pos) <= limit:
            return True
        for start in range(left_pos, min(left_pos + limit, len(left) - _IN_STEP) + 1):
            if (
                match_pos := right.find(
                    left[start : start + _IN_STEP],
                    right_pos,
                    right_pos + limit + _IN_STEP,
                )
            ) >= 0:
                break
        else:
            return False
        limit = limit - max(start - left_pos, match_pos - right_pos)
        left_pos = start
        right_pos = match_pos
    return False


def _within_edits_batched(
    lines: list[str], pairs: np.ndarray, limits: np.ndarray, width: int
) -> np.ndarray:
    """Run the `within_edits` recurrence with one `width`-bit lane per pair, skipping common prefixes and suffixes.

    A path that leaves the diagonal must return to it, so the band needs only half of the spare edits on each side.
    Characters read past either end of a line cannot lower a path's cost.
    """
    lengths = np.array([len(line) for line in lines])
    pairs = np.where(lengths[pairs[0]] <= lengths[pairs[1]], pairs, pairs[::-1])
    padding = " " * (width + _COLUMNS_PER_STEP)
    characters = code_points(padding + "".join(lines) + padding)
    windows = sliding_window_view(
        characters.astype(np.min_scalar_type(characters.max())), len(padding)
    )
    n_columns = lengths[pairs[0]]
    distance = lengths[pairs[1]] - lengths[pairs[0]]
    slack = np.maximum(limits - distance, 0) // 2
    short_starts, long_starts = lengths_to_offsets(lengths)[pairs] + len(padding)
    prefix_lengths = _common_prefix_lengths(
        windows, short_starts, long_starts, n_columns
    )
    reversed_starts = (
        len(characters) - short_starts - n_columns,
        len(characters) - long_starts - n_columns - distance,
    )
    n_columns = (
        n_columns
        - prefix_lengths
        - _common_prefix_lengths(
            windows[::-1, ::-1], *reversed_starts, n_columns - prefix_lengths
        )
    )
    short_starts = short_starts + prefix_lengths
    long_starts = long_starts + prefix_lengths
    last_byte = (slack + distance) // 8
    last_bit = (1 << (slack + distance) % 8).astype(np.uint8)
    vn = np.packbits(np.arange(width) < slack[:, None], axis=1, bitorder="little")
    vp = ~vn
    active = np.arange(len(limits))
    column = 0
    while len(
        active := active[
            (distance[active] <= limits[active]) & (column < n_columns[active])
        ]
    ):
        step = min(
            _CELLS_PER_STEP // (len(active) * width) + 1, 2 * width, _COLUMNS_PER_STEP
        )
        bands = sliding_window_view(
            windows[long_starts[active] - slack[active] + column, : width + step - 1],
            width,
            axis=1,
        )
        matches = bands == windows[short_starts[active] + column, :step, None]
        eq_masks = (
            np.packbits(matches, bitorder="little")
            .view(f"V{width // 8}")
            .reshape(len(active), step)
            .T.copy()
        )
        states = _advance(eq_masks.view(np.uint8), vp[active], vn[active])
        d0_masks, vp[active], vn[active] = states[:step], states[-2], states[-1]
        costs = (
            d0_masks[:, np.arange(len(active)), last_byte[active]] & last_bit[active]
            == 0
        )
        distance[active] += (
            costs & (column + np.arange(step)[:, None] < n_columns[active])
        ).sum(axis=0)
        column += step
    return distance <= limits


def _common_prefix_lengths(
    windows: np.ndarray,
    left_starts: np.ndarray,
    right_starts: np.ndarray,
    max_lengths: np.ndarray,
) -> np.ndarray:
    """Return the common prefix length, capped at `max_lengths`, for each pair of offsets into the windowed text."""
    lengths = np.zeros(len(max_lengths), np.int64)
    active = np.arange(len(max_lengths))
    while len(active := active[lengths[active] < max_lengths[active]]):
        mismatches = (
            windows[left_starts[active] + lengths[active]]
            != windows[right_starts[active] + lengths[active]]
        )
        has_mismatch = mismatches.any(axis=1)
        lengths[active] += np.where(
            has_mismatch, mismatches.argmax(axis=1), windows.shape[1]
        )
        active = active[~has_mismatch]
    return np.minimum(lengths, max_lengths)


def _advance(
    eq_masks: np.ndarray, initial_vp: np.ndarray, initial_vn: np.ndarray
) -> np.ndarray:
    """Return each column's `d0` mask followed by the final `vp` and `vn`, each as one row of bytes per lane.

    All lanes are packed into one integer. The top bit of each lane stays clear so carries cannot reach the next.
    """
    n_lanes, lane_bytes = initial_vp.shape
    band_mask = int.from_bytes(
        (b"\xff" * (lane_bytes - 1) + b"\x7f") * n_lanes, "little"
    )
    vp, vn = (
        int.from_bytes(bits.tobytes(), "little") & band_mask
        for bits in (initial_vp, initial_vn)
    )
    d0_masks = []
    for column in eq_masks:
        eq = int.from_bytes(column.tobytes(), "little")
        d0_masks.append(d0 := ((((eq & vp) + vp) ^ vp) | eq | vn) & band_mask)
        hp = vn | band_mask ^ (d0 | vp)
        hn = d0 & vp
        d0_shifted = d0 >> 1 & band_mask
        vp, vn = hn | band_mask ^ (d0_shifted | hp), d0_shifted & hp
    states = b"".join(
        state.to_bytes(n_lanes * lane_bytes, "little") for state in (*d0_masks, vp, vn)
    )
    return np.frombuffer(states, np.uint8).reshape(-1, n_lanes, lane_bytes)


def _strip_common_affixes(left: str, right: str) -> tuple[str, str]:
    """Strip the common prefix and suffix, which do not affect the edit distance."""
    prefix_length = len(commonprefix([left, right]))
    suffix_length = len(
        commonprefix([left[prefix_length:][::-1], right[prefix_length:][::-1]])
    )
    return (
        left[prefix_length : len(left) - suffix_length],
        right[prefix_length : len(right) - suffix_length],
    )


def parity_sketches(lines: Sequence[str]) -> np.ndarray:
    """Return a 64-bit sketch per line. Each bigram flips one bit, so near-duplicates have a small Hamming distance."""
    characters = code_points("\n" + "\n".join(lines) + "\n").astype(np.uint64)
    bits = np.uint64(1) << (
        mix64(mix64(characters[:-1]) + characters[1:]) >> np.uint64(58)
    )
    return np.bitwise_xor.reduceat(
        bits, lengths_to_offsets(np.array([len(line) + 1 for line in lines]))[:-1]
    )


def character_counts(lines: Sequence[str]) -> np.ndarray:
    """Return a character histogram per line, with `COUNT_BINS` one-byte counters that wrap on overflow."""
    row_offsets = np.repeat(
        np.arange(len(lines)) * COUNT_BINS, [len(line) for line in lines]
    )
    counts = np.bincount(
        row_offsets + code_points("".join(lines)) % COUNT_BINS,
        minlength=len(lines) * COUNT_BINS,
    )
    return counts.astype(np.int8).reshape(-1, COUNT_BINS)


def edit_distance_lower_bound(
    counts: np.ndarray,
    lengths: np.ndarray,
    left_rows: np.ndarray,
    right_rows: np.ndarray,
) -> np.ndarray:
    """Return a lower bound on each row pair's distance. An edit changes two counts, or one count and the length."""
    count_diffs = np.abs(
        counts.take(left_rows, axis=0) - counts.take(right_rows, axis=0)
    ).view(np.uint8)
    return (
        np.einsum("ij->i", count_diffs, dtype=np.uint16)
        + np.abs(lengths[left_rows] - lengths[right_rows])
        + 1
    ) // 2
