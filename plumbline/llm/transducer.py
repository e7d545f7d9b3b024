"""A byte-level BPE tokenizer compiled into a deterministic transducer that counts tokens.

It reads one character at a time. A state holds only what later characters can still affect: the pre-tokenizer
state and the bytes of the current word whose tokens are not yet final. Each transition is annotated with the
number of tokens it finalizes. The state space is finite but far larger than any corpus reaches, so transitions
are compiled lazily on first use and then cached.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import regex

from plumbline.llm.batches import mix64
from plumbline.llm.characters import mask_recent_unicode
from plumbline.llm.vocabularies import MergeList, merge_bytes

# Sentinel symbols outside the Unicode range: end of text, special token, and no-op.
END = 0x110000
SPECIAL = 0x110001
NOTHING = 0x110002
_SYMBOL_BITS = 21

# Suffixes that the pre-tokenizer splits into separate words.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_CHARACTER_CLASS = regex.compile(
    r"(?P<letters>\p{L})|(?P<numbers>\p{N})|(?P<spaces>\s)|(?P<marks>.)", regex.DOTALL
)

# The current word's type, its pending bytes, and buffered characters that may belong to another word.
State = tuple[str, bytes, str]
BETWEEN_WORDS: State = ("none", b"", "")


class CountingRules:
    """The transition function. A word is a contraction, a run of whitespace, or a run of letters, numbers or marks
    with at most one leading space. When whitespace precedes a word, its last character is split off the run.
    """

    def __init__(self, merges: MergeList):
        self._rank_of = merges.ranks.get
        tokens = (left + right for left, right in merges.ranks)
        self._unfinished = {
            token[:length] for token in tokens for length in range(1, len(token))
        }
        self._token_ends: dict[bytes, int] = {b"": 1}

    def step(self, state: State, symbol: int) -> tuple[State, int]:
        """Consume `symbol` and return the next state and the number of tokens finalized."""
        if symbol < END:
            return self._read(state, chr(symbol))
        if symbol == NOTHING:
            return state, 0
        return BETWEEN_WORDS, self._finish(state) + (symbol == SPECIAL)

    def forget(self) -> None:
        """Clear the encoding cache."""
        self._token_ends = {b"": 1}

    def _read(self, state: State, character: str) -> tuple[State, int]:
        word_type, pending, buffered = state
        char_class = _classify_character(character)
        if word_type == char_class:
            to_append, to_buffer = (
                (buffered, character) if word_type == "spaces" else (character, "")
            )
            return self._settle(word_type, pending + to_append.encode(), to_buffer)
        if word_type == "none":
            if char_class == "spaces" or character == "'":
                return (
                    char_class if char_class == "spaces" else "contraction",
                    b"",
                    character,
                ), 0
            return self._settle(char_class, character.encode(), "")
        if word_type == "contraction":
            if buffered + character in CONTRACTIONS:
                return BETWEEN_WORDS, self._count((buffered + character).encode())
            if any(suffix.startswith(buffered + character) for suffix in CONTRACTIONS):
                return (word_type, b"", buffered + character), 0
            resume_state, token_count = self._plain_apostrophe(buffered)
        elif word_type == "spaces" and buffered == " ":
            resume_state = (char_class, b" ", "")
            token_count = self._count(pending)
        else:
            resume_state = BETWEEN_WORDS
            token_count = self._count(pending) + self._count(buffered.encode())
        next_state, extra_count = self._read(resume_state, character)
        return next_state, token_count + extra_count

    def _plain_apostrophe(self, buffered: str) -> tuple[State, int]:
        """Reprocess an incomplete contraction, treating its apostrophe as punctuation."""
        apostrophe_state = ("marks", b"'", "")
        return (
            self._read(apostrophe_state, buffered[1])
            if buffered[1:]
            else (apostrophe_state, 0)
        )

    def _finish(self, state: State) -> int:
        (_, pending, buffered), count = (
            self._plain_apostrophe(state[2])
            if state[0] == "contraction"
            else (state, 0)
        )
        return count + self._count(pending + buffered.encode())

    def _settle(
        self, word_type: str, pending: bytes, buffered: str
    ) -> tuple[State, int]:
        """Finalize the leading tokens that no continuation of the word can change.

        For any continuation, a token boundary falls either at the end of `pending` or just before a suffix that
        could extend into a token. BPE encodes the bytes before a boundary independently of what follows, so a
        boundary shared by the encodings of all those prefixes is final.
        """
        shared_boundaries = self._ends(pending)
        for offset in range(len(pending)):
            if pending[offset:] in self._unfinished:
                shared_boundaries &= self._ends(pending[:offset])
        offset = shared_boundaries.bit_length() - 1
        return (word_type, pending[offset:], buffered), self._count(pending[:offset])

    def _count(self, word: bytes) -> int:
        return self._ends(word).bit_count() - 1

    def _ends(self, word: bytes) -> int:
        """Return a bitmask of the word's token boundaries: offset 0 and each token's end offset."""
        boundaries = self._token_ends.get(word)
        if boundaries is None:
            boundaries = 1
            for token in reversed(merge_bytes(word, self._rank_of)):
                boundaries = boundaries << len(token) | 1
            self._token_ends[word] = boundaries
        return boundaries


class Transducer:
    """Compiled transitions between state IDs, stored in a hash table that supports vectorized lookups."""

    def __init__(self, rules: CountingRules):
        self._rules = rules
        self._states = [BETWEEN_WORDS]
        self.restart(0)

    def restart(self, state: int) -> int:
        """Clear compiled transitions to free memory and return the new ID of `state`. The start state remains 0."""
        self._states = list(dict.fromkeys([BETWEEN_WORDS, self._states[state]]))
        self._numbers = {state: state_id for state_id, state in enumerate(self._states)}
        self._keys, self._moves = np.full(2**16, -1), np.zeros(2**16, np.int64)
        self._rules.forget()
        self.transitions = 0
        return len(self._states) - 1

    def run(
        self, states: np.ndarray, symbol_matrix: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Process each row of symbols from its own start state. Return the final state and token count per row."""
        counts = np.zeros(len(states), np.int64)
        for symbols in np.ascontiguousarray(symbol_matrix.T):
            keys = states << _SYMBOL_BITS | symbols
            slots, missing = self._find(keys)
            if len(missing):
                self._compile(np.unique(keys[missing]))
                slots, _ = self._find(keys)
            transitions = self._moves[slots]
            states = transitions >> 32
            counts += transitions & 0xFFFFFFFF
        return states, counts

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's existing or insertion slot, found by linear probing, and the indices of missing keys."""
        slot_mask = len(self._keys) - 1
        slots = (
            mix64(keys.view(np.uint64)) >> np.uint64(64 - slot_mask.bit_length())
        ).view(np.int64)
        probing = initial_misses = np.flatnonzero(self._keys[slots] != keys)
        while len(probing):
            slot_keys = self._keys[slots[probing]]
            probing = probing[(slot_keys != keys[probing]) & (slot_keys >= 0)]
            slots[probing] = (slots[probing] + 1) & slot_mask
        return slots, initial_misses[self._keys[slots[initial_misses]] < 0]

    def _compile(self, keys: np.ndarray) -> None:
        transitions = []
        for key in keys.tolist():
            state, count = self._rules.step(
                self._states[key >> _SYMBOL_BITS], key & (1 << _SYMBOL_BITS) - 1
            )
            state_id = self._numbers.setdefault(state, len(self._states))
            if state_id == len(self._states):
                self._states.append(state)
            transitions.append(state_id << 32 | count)
        self.transitions += len(keys)
        if 4 * self.transitions > len(self._keys):
            occupied = self._keys >= 0
            existing_entries = self._keys[occupied], self._moves[occupied]
            capacity = 1 << (4 * self.transitions).bit_length()
            self._keys, self._moves = np.full(capacity, -1), np.zeros(
                capacity, np.int64
            )
            self._insert(*existing_entries)
        self._insert(keys, np.array(transitions))

    def _insert(self, keys: np.ndarray, transitions: np.ndarray) -> None:
        while len(keys):
            slots, _ = self._find(keys)
            self._keys[slots] = keys
            inserted = self._keys[slots] == keys
            self._moves[slots[inserted]] = transitions[inserted]
            keys = keys[~inserted]
            transitions = transitions[~inserted]


@cache
def _classify_character(character: str) -> str:
    return _CHARACTER_CLASS.match(mask_recent_unicode(character)).lastgroup
