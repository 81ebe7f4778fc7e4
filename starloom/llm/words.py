"""Vectorized tokenization and shingling of text batches into flat arrays of 64-bit hashes."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from starloom.llm.workers import lengths_to_offsets


@dataclass(frozen=True)
class RaggedArray:
    """One list of numbers per text, stored as a flat `values` array delimited by `offsets`."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.offsets)

    def lists(self) -> list[np.ndarray]:
        """Return a view of each list."""
        return [
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        ]

    def reduce(self, operation: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce `values` to one result per list using this array's offsets; 0 for empty lists."""
        non_empty = self.sizes > 0
        reduced = operation.reduceat(values, self.offsets[:-1][non_empty])
        result = np.zeros(len(non_empty), reduced.dtype)
        result[non_empty] = reduced
        return result

    def distinct(self) -> tuple[RaggedArray, np.ndarray]:
        """Return each list's distinct values in ascending order, along with their counts."""
        values = self.values.copy()
        for segment in RaggedArray(values, self.offsets).lists():
            segment.sort()
        is_start = np.append(values != np.roll(values, 1), True)
        is_start[self.offsets] = True
        starts = np.flatnonzero(is_start)
        return RaggedArray(
            values[starts[:-1]], np.searchsorted(starts, self.offsets)
        ), np.diff(starts)

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow list array of signed 64-bit integers."""
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), self.values.view(np.int64)
        )


def hash_words(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Lowercase ASCII letters, split on ASCII whitespace, and return word hashes and lengths."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = tokens.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))
    codes = encoded.indices.to_numpy()
    lengths = pc.utf8_length(encoded.dictionary).to_numpy()[codes]
    # Leading or trailing whitespace produces an empty token.
    is_word = lengths > 0
    offsets = lengths_to_offsets(is_word)[
        lengths_to_offsets(tokens.value_lengths().to_numpy())
    ]
    return RaggedArray(hashes[codes[is_word]], offsets), lengths[is_word]


def hash_shingles(words: RaggedArray, shingle_size: int) -> RaggedArray:
    """Hash every shingle of `shingle_size` words. A shorter text forms a single shingle."""
    positions = np.arange(len(words.values))
    remaining = np.repeat(words.offsets[1:], words.sizes) - positions
    hashes = np.zeros(len(positions), np.uint64)
    for shift in range(shingle_size):
        hashes = mix64(hashes + np.roll(words.values, -shift) * (remaining > shift))
    is_complete = remaining >= np.repeat(
        np.minimum(words.sizes, shingle_size), words.sizes
    )
    return RaggedArray(
        hashes[is_complete], lengths_to_offsets(is_complete)[words.offsets]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
