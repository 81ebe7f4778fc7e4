"""Byte-pair encoding as a deterministic transducer whose transitions emit token counts.

BPE needs only bounded lookahead (Berglund and van der Merwe, "Formalizing BPE tokenization",
2023), so finitely many states suffice. A state represents the bytes of the current word whose
tokenization still depends on later input. The full transition table would be far too large, so
each transition is compiled from the merge rules on first use, as in a regex engine's lazy DFA.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache
from itertools import accumulate, pairwise

import numpy as np

START_STATE = 0

# An input symbol is a byte value (plus WORD_END if it ends a word), SPECIAL_TOKEN or PADDING.
WORD_END = 256
SPECIAL_TOKEN = 512
PADDING = 513

_SYMBOL_BITS = 10
_EMPTY_SLOT = -1
_HASH_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)


class CountingTransducer:
    """Token-counting transducer for a list of BPE merges. `trim` resets it above `max_states`."""

    def __init__(
        self, merges: Sequence[tuple[bytes, ...]], max_states: int = 600_000
    ) -> None:
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        self._no_merge = len(merges)
        tokens = [b"".join(pair) for pair in merges]
        self._unfinished = {
            token[:size] for token in tokens for size in range(1, len(token))
        }
        self._cuts = lru_cache(maxsize=1 << 16)(self._token_cuts)
        self._max_states = max_states
        self._forget()

    def run(
        self, chunks: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the chunks in lockstep from their entry states; return exit states and token counts."""
        states = states.astype(np.int64)
        counts = np.zeros(len(states), np.int64)
        for symbols in np.ascontiguousarray(chunks.T):
            slots = self._transitions(states << _SYMBOL_BITS | symbols)
            states = self._targets[slots].astype(np.int64)
            counts += self._emitted[slots]
        return states, counts

    def trim(self, state: int) -> int:
        """Clear the state cache if it exceeds `max_states`, and return the current id of `state`."""
        pending_bytes = self._pending[state]
        if len(self._pending) > self._max_states:
            self._forget()
        return self._state(pending_bytes)

    def _forget(self) -> None:
        self._pending = [b""]
        self._numbers = {b"": START_STATE}
        self._allocate(1 << 16)

    def _state(self, pending_bytes: bytes) -> int:
        state_id = self._numbers.setdefault(pending_bytes, len(self._pending))
        if state_id == len(self._pending):
            self._pending.append(pending_bytes)
        return state_id

    def _compile(self, key: int) -> tuple[int, int]:
        """Compute a transition's target state and emitted token count."""
        state, symbol = divmod(key, 1 << _SYMBOL_BITS)
        if symbol >= SPECIAL_TOKEN:
            return START_STATE, int(symbol == SPECIAL_TOKEN)
        word = self._pending[state] + bytes([symbol % WORD_END])
        boundary_mask = self._cuts(word)
        if symbol < WORD_END:
            # The token containing the next byte starts either at that byte or at a suffix of the
            # word that is a token prefix, and the bytes before it are encoded independently.
            # Boundaries shared by all of those encodings are therefore final.
            for start in range(len(word)):
                if word[start:] in self._unfinished:
                    boundary_mask &= self._cuts(word[:start])
        return (
            self._state(word[boundary_mask.bit_length() :]),
            boundary_mask.bit_count(),
        )

    def _token_cuts(self, word: bytes) -> int:
        """Apply BPE to a word and return a bitmask marking the last byte of each token."""
        get_rank = self._ranks.get
        no_merge = self._no_merge
        tokens = [word[i : i + 1] for i in range(len(word))]
        ranks = [get_rank(pair, no_merge) for pair in pairwise(tokens)]
        while ranks and (min_rank := min(ranks)) < no_merge:
            i = ranks.index(min_rank)
            tokens[i] += tokens.pop(i + 1)
            del ranks[i]
            if i > 0:
                ranks[i - 1] = get_rank((tokens[i - 1], tokens[i]), no_merge)
            if i < len(ranks):
                ranks[i] = get_rank((tokens[i], tokens[i + 1]), no_merge)
        return sum([1 << end for end in accumulate(map(len, tokens))]) >> 1

    def _transitions(self, keys: np.ndarray) -> np.ndarray:
        """Return the hash table slots for the transition keys, compiling any that are missing."""
        slots = self._probe(keys)
        misses = np.flatnonzero(self._keys[slots] == _EMPTY_SLOT)
        if not len(misses):
            return slots
        missing_keys = np.unique(keys[misses])
        compiled = np.array([self._compile(key) for key in missing_keys.tolist()])
        rehashed = self._reserve(len(missing_keys))
        self._store(missing_keys, *compiled.T)
        if rehashed:
            return self._probe(keys)
        slots[misses] = self._probe(keys[misses])
        return slots

    def _probe(self, keys: np.ndarray) -> np.ndarray:
        """Find each key's slot, or the empty slot to insert it into, using linear probing."""
        slot_mask = len(self._keys) - 1
        slots = (keys * _HASH_MULTIPLIER) >> (64 - slot_mask.bit_length()) & slot_mask
        unresolved = np.flatnonzero(self._keys[slots] != keys)
        while len(unresolved):
            stored_keys = self._keys[slots[unresolved]]
            unresolved = unresolved[
                (stored_keys != _EMPTY_SLOT) & (stored_keys != keys[unresolved])
            ]
            slots[unresolved] = (slots[unresolved] + 1) & slot_mask
        return slots

    def _store(self, keys: np.ndarray, targets: np.ndarray, counts: np.ndarray) -> None:
        self._size += len(keys)
        while len(keys):
            slots = self._probe(keys)
            self._keys[slots] = keys
            inserted = self._keys[slots] == keys
            self._targets[slots[inserted]], self._emitted[slots[inserted]] = (
                targets[inserted],
                counts[inserted],
            )
            keys = keys[~inserted]
            targets = targets[~inserted]
            counts = counts[~inserted]

    def _reserve(self, n_new_keys: int) -> bool:
        """Grow the table to keep its load factor at most 0.5. Return whether it was rehashed."""
        min_capacity = 2 * (self._size + n_new_keys)
        if min_capacity <= len(self._keys):
            return False
        occupied = self._keys != _EMPTY_SLOT
        entries = self._keys[occupied], self._targets[occupied], self._emitted[occupied]
        self._allocate(1 << min_capacity.bit_length())
        self._store(*entries)
        return True

    def _allocate(self, capacity: int) -> None:
        self._keys = np.full(capacity, _EMPTY_SLOT, np.int64)
        self._targets = np.zeros(capacity, np.int32)
        self._emitted = np.zeros(capacity, np.int16)
        self._size = 0
