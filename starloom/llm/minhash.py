"""MinHash sketches with tensored banding (Andoni and Indyk, 2006; Christiani, 2019).

Standard LSH banding computes new minhashes for every table. Here, m small collections of minhashes
each produce a half key, and each pair of half keys forms a table key. This gives m (m - 1) / 2
tables from m collections: by default, 378 tables of 8 minhashes need 112 hashes instead of 3,024.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import flatten, transform, xxhash64
from xxhash import xxh3_128_digest

from starloom.llm.words import RaggedArray, hash_words, mix64, hash_shingles

SKETCH_TYPE = "struct<n_shingles: long, digest: binary, half_keys: array<long>>"


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> RaggedArray:
    """Return the distinct 64-bit shingle hashes of each text, in ascending order."""
    word_hashes, _ = hash_words(texts)
    return hash_shingles(word_hashes, shingle_size).distinct()[0]


@dataclass(frozen=True)
class TensoredBands:
    """LSH banding parameters: the number of collections and of minhashes per collection."""

    collections: int
    hashes_each: int

    @classmethod
    def for_threshold(
        cls, threshold: float, max_miss_rate: float = 1e-5
    ) -> TensoredBands:
        """Choose the fewest collections that meet `max_miss_rate` at the similarity threshold.

        Uses the largest collection size, from 1 to 8, with a half-key match rate of at least 40%
        at the threshold, or 1 if none qualifies.
        """
        hashes_each = max(
            size for size in range(1, 9) if size == 1 or threshold**size >= 0.4
        )
        configs = (cls(collections, hashes_each) for collections in count(2))
        return next(
            bands
            for bands in configs
            if bands.miss_probability(threshold) <= max_miss_rate
        )

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two sets share fewer than two half keys, so no table key."""
        p_match = similarity**self.hashes_each
        n_others = self.collections - 1
        return (1 - p_match) ** n_others * (1 + n_others * p_match)

    def sketch(self, sets: RaggedArray) -> pa.Array:
        """Compute the size, 128-bit digest and half keys of each shingle set."""
        seeds = np.arange(1, self.collections * self.hashes_each + 1, dtype=np.uint64)
        # The shingle hashes are well mixed, so an odd multiplier is a good permutation of them.
        multipliers = (mix64(seeds) | np.uint64(1)).reshape(self.collections, -1)
        keys = np.zeros((self.collections, len(sets.sizes)), np.uint64)
        permuted = np.empty_like(sets.values)
        for key, collection in zip(keys, multipliers, strict=True):
            for multiplier in collection:
                np.multiply(sets.values, multiplier, out=permuted)
                key[:] = mix64(key + sets.reduce(np.minimum, permuted))
        digests = list(map(xxh3_128_digest, sets.lists()))
        half_keys = RaggedArray(
            keys.T.ravel(), np.arange(len(sets.offsets)) * self.collections
        )
        return pa.StructArray.from_arrays(
            [sets.sizes, pa.array(digests, pa.binary()), half_keys.to_arrow()],
            ["n_shingles", "digest", "half_keys"],
        )


def table_keys(half_keys: Column) -> Column:
    """Hash each pair of half keys into an LSH table key. `half_keys` must be in ascending order."""

    def hash_pairs(first: Column, i: Column) -> Column:
        remaining_keys = F.slice(half_keys, i + 2, F.size(half_keys))
        return transform(remaining_keys, lambda second: xxhash64(first, second))

    return flatten(transform(half_keys, hash_pairs))
