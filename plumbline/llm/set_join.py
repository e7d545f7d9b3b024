"""Exact Jaccard similarity join within one tile, using set relations to skip redundant work.

Both optimisations are from Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity
Join" (VLDB 2017). Index-level skipping groups each posting list into blocks by set size, sorted by position, so a
block scan stops at the first entry that fails the position filter. Answer-level skipping avoids probing for a set
similar to the last one probed, by reusing that set's overlap counts and adjusting for the tokens that differ.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from plumbline.llm.batches import expand_ranges, lengths_to_offsets


@dataclass(frozen=True)
class TokenSet:
    """A set of `size` globally ordered tokens. `tokens` holds only the trailing ones, which also occur in other sets.

    `owned` flags, for each of those tokens within the prefix, whether this tile owns it. A pair belongs to the tile
    that owns its first common token, so it is counted once even if it appears in several tiles.
    """

    size: int
    tokens: np.ndarray
    owned: np.ndarray

    @property
    def prefix(self) -> np.ndarray:
        return self.tokens[: len(self.owned)]

    @property
    def prefix_positions(self) -> np.ndarray:
        return self.size - len(self.tokens) + np.arange(len(self.owned))


class SkippingIndex:
    """Inverted index over the sets on one side of a tile. Token ids must be less than `n_tokens`."""

    def __init__(self, sets: Sequence[TokenSet], n_tokens: int, percent: int):
        self._percent = percent
        self._sizes = np.array([token_set.size for token_set in sets])
        self._holders = np.zeros((n_tokens, (len(sets) + 7) // 8), np.uint8)
        for set_id, token_set in enumerate(sets):
            self._holders[token_set.tokens, set_id // 8] |= 128 >> set_id % 8

        set_ids = np.repeat(
            np.arange(len(sets)), [len(token_set.prefix) for token_set in sets]
        )
        block_keys = (
            np.concatenate([token_set.prefix for token_set in sets]) << 32
            | self._sizes[set_ids]
        )
        self._blocks, block_ids = np.unique(block_keys, return_inverse=True)
        entries = block_ids << 32 | np.concatenate(
            [token_set.prefix_positions for token_set in sets]
        )
        order = np.argsort(entries)
        self._entries = entries[order]
        self._numbers = set_ids[order]
        self._block_starts = lengths_to_offsets(np.bincount(block_ids))

    def partners(self, probes: Sequence[TokenSet]) -> Iterator[np.ndarray]:
        """Yield the ids of the sets similar to each probe, limited to pairs owned by this tile."""
        anchor = np.zeros(0, np.int64)
        anchor_overlaps = None
        scratch_mask = np.zeros(len(self._holders), bool)
        for probe in probes:
            added = _set_difference(probe.tokens, anchor, scratch_mask)
            removed = _set_difference(anchor, probe.tokens, scratch_mask)
            if 2 * (len(added) + len(removed)) <= len(probe.tokens):
                if anchor_overlaps is None:
                    anchor_overlaps = self._overlaps(anchor)
                candidates = np.arange(len(self._sizes))
                overlaps = (
                    anchor_overlaps + self._overlaps(added) - self._overlaps(removed)
                )
            else:
                anchor, anchor_overlaps = probe.tokens, None
                candidates = self._probe(probe)
                masks = (128 >> candidates % 8).astype(np.uint8)
                overlaps = np.count_nonzero(
                    self._holders[np.ix_(probe.tokens, candidates // 8)] & masks, axis=0
                )
            matches = candidates[
                overlaps >= self._needed(probe.size, self._sizes[candidates])
            ]
            yield matches[self._owned(probe)[matches]]

    def _probe(self, probe: TokenSet) -> np.ndarray:
        """Return the ids of the candidate sets that pass the prefix, length and position filters."""
        min_size = -(-probe.size * self._percent // 100)
        max_size = min(probe.size * 100 // self._percent, 2**31)
        first_blocks = np.searchsorted(self._blocks, probe.prefix << 32 | min_size)
        block_counts = (
            np.searchsorted(self._blocks, probe.prefix << 32 | max_size, side="right")
            - first_blocks
        )
        block_ids = expand_ranges(first_blocks, block_counts)
        sizes = self._blocks[block_ids] & 0xFFFFFFFF
        min_overlaps = self._needed(probe.size, sizes)
        is_feasible = (
            probe.size - np.repeat(probe.prefix_positions, block_counts) >= min_overlaps
        )
        starts = self._block_starts[block_ids[is_feasible]]
        ends = np.searchsorted(
            self._entries,
            (block_ids << 32 | sizes - min_overlaps)[is_feasible],
            side="right",
        )
        return np.unique(self._numbers[expand_ranges(starts, ends - starts)])

    def _needed(self, size: int, other_sizes: np.ndarray) -> np.ndarray:
        return -(-self._percent * (size + other_sizes) // (100 + self._percent))

    def _overlaps(self, tokens: np.ndarray) -> np.ndarray:
        return np.unpackbits(self._holders[tokens], axis=1, count=len(self._sizes)).sum(
            axis=0, dtype=np.int32
        )

    def _owned(self, probe: TokenSet) -> np.ndarray:
        seen = np.bitwise_or.accumulate(self._holders[probe.prefix])
        first_seen = np.concatenate([seen[:1], seen[1:] ^ seen[:-1]])
        return np.unpackbits(
            np.bitwise_or.reduce(first_seen[probe.owned]), count=len(self._sizes)
        ).view(bool)


def _set_difference(
    tokens: np.ndarray, excluded: np.ndarray, zeroed_mask: np.ndarray
) -> np.ndarray:
    zeroed_mask[excluded] = True
    difference = tokens[~zeroed_mask[tokens]]
    zeroed_mask[excluded] = False
    return difference
