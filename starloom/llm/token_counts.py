"""Exact token counting with a finite-state transducer, without materializing tokens.

Texts are split into fixed-size chunks regardless of word boundaries, and each task runs thousands
of chunks through the transducer in lockstep. Each chunk yields a state map from its possible entry
states to the exit state and the number of tokens emitted. A parallel prefix scan composes the maps.
No rows are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from starloom.llm.expressions import with_struct_fields
from starloom.llm.tokenizer import ByteLevelTokenizer, PreTokenizedTexts
from starloom.llm.transducer import (
    PADDING,
    SPECIAL_TOKEN,
    START_STATE,
    WORD_END,
    CountingTransducer,
)
from starloom.llm.workers import lengths_to_offsets, make_text_udf

# State map entries are keyed by `chunk * _CHUNK_STRIDE + state`.
_CHUNK_STRIDE = 1 << 32
# Number of preceding symbols used to predict a chunk's entry state.
_LOOKBACK = 16
# Number of chunks on which to try an unpredicted entry state, since it recurs in periodic text.
_LOOKAHEAD = 32


def count_tokens(
    documents: DataFrame, tokenizer_file: str, text: str = "text"
) -> DataFrame:
    """Add an `n_tokens` column with each text's token count, without adding BOS or EOS tokens.

    `tokenizer_file` is a byte-level BPE file from the `tokenizers` library and is only needed on
    the driver. As in that library, a special token's string counts as one token. Null and empty
    texts have 0 tokens. Each row is counted independently, without truncation.
    """
    spark = documents.sparkSession
    broadcast_counter = spark.sparkContext.broadcast(
        TokenCounter(ByteLevelTokenizer(tokenizer_file))
    )
    count_udf = make_text_udf(
        spark, lambda texts: pa.array(broadcast_counter.value.count(texts)), "long"
    )
    return with_struct_fields(documents, struct(count_udf(text).alias("n_tokens")))


@dataclass(frozen=True)
class StateMaps:
    """State maps for consecutive chunks: sorted `entries` with their exit states and token counts."""

    entries: np.ndarray
    exits: np.ndarray
    counts: np.ndarray

    def find(self, chunk_ids: np.ndarray | int, states: np.ndarray | int) -> np.ndarray:
        """Return the indices in `entries` of the given (chunk, state) pairs."""
        return np.searchsorted(self.entries, chunk_ids * _CHUNK_STRIDE + states)

    def composed(self) -> StateMaps:
        """Compose each map with all later ones, doubling the number of chunks covered per step."""
        exits = self.exits.copy()
        counts = self.counts.copy()
        successors = self.find(self.entries // _CHUNK_STRIDE + 1, self.exits)
        while len(active := np.flatnonzero(successors < len(successors))):
            next_indices = successors[active]
            counts[active] += counts[next_indices]
            exits[active], successors[active] = (
                exits[next_indices],
                successors[next_indices],
            )
        return StateMaps(self.entries, exits, counts)


@dataclass
class TokenCounter:
    """Per-process token counter that caches compiled transitions across batches."""

    tokenizer: ByteLevelTokenizer
    chunk_bytes: int = 128
    lanes: int = 16_384

    @cached_property
    def transducer(self) -> CountingTransducer:
        """The transducer, built lazily so that only the tokenizer definition is broadcast."""
        return CountingTransducer(self.tokenizer.merges())

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text. Texts must be non-null."""
        chunks, chunk_offsets = _split_into_chunks(
            self.tokenizer.split(texts), self.chunk_bytes
        )
        token_offsets = np.zeros(len(chunk_offsets), np.int64)
        state, total = START_STATE, 0
        for block_start in range(0, len(chunks), self.lanes):
            block = chunks[block_start : block_start + self.lanes]
            state = self.transducer.trim(state)
            maps = self._state_maps(block, state).composed()
            entry_index = maps.find(0, state)
            state = maps.exits[entry_index]
            total = total + maps.counts[entry_index]
            # Every text begins in the start state.
            in_block = (chunk_offsets >= block_start) & (
                chunk_offsets < block_start + len(block)
            )
            token_offsets[in_block] = (
                total
                - maps.counts[
                    maps.find(chunk_offsets[in_block] - block_start, START_STATE)
                ]
            )
        token_offsets[chunk_offsets == len(chunks)] = total
        return np.diff(token_offsets)

    def _state_maps(self, chunks: np.ndarray, initial_state: int) -> StateMaps:
        """Build state maps, adding states until each chunk's exits are all entries of the next.

        The end of a word resets the transducer, so most chunks have one predictable entry state.
        """
        tails = chunks[:-1, -_LOOKBACK:]
        predicted_states, _ = self.transducer.run(
            tails, np.full(len(tails), START_STATE)
        )
        long_word_chunks = np.flatnonzero((tails < WORD_END).all(axis=1)) + 1
        pending_keys = np.arange(len(chunks)) * _CHUNK_STRIDE + np.append(
            initial_state, predicted_states
        )
        computed = np.empty((3, 0), np.int64)
        while len(pending_keys):
            chunk_ids, states = np.divmod(pending_keys, _CHUNK_STRIDE)
            exits, counts = self.transducer.run(chunks[chunk_ids], states)
            computed = np.hstack([computed, [pending_keys, exits, counts]])
            missing_keys = np.setdiff1d(
                (chunk_ids + 1) * _CHUNK_STRIDE + exits, computed[0]
            )
            candidate_keys = np.add.outer(
                missing_keys, np.arange(_LOOKAHEAD) * _CHUNK_STRIDE
            )
            pending_keys = np.setdiff1d(
                candidate_keys[
                    np.isin(candidate_keys // _CHUNK_STRIDE, long_word_chunks)
                ],
                computed[0],
            )
        return StateMaps(*computed[:, np.argsort(computed[0])])


def _split_into_chunks(
    pretokenized: PreTokenizedTexts, chunk_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' symbols as padded fixed-size chunks, and each text's chunk offsets."""
    symbols = pretokenized.data + pretokenized.ends_word * np.uint16(WORD_END)
    symbols[pretokenized.special] = np.where(
        pretokenized.ends_word[pretokenized.special], SPECIAL_TOKEN, PADDING
    )
    lengths = np.diff(pretokenized.offsets)
    padding = -lengths % chunk_size
    data_mask = np.repeat(
        np.tile([True, False], len(lengths)), np.stack([lengths, padding], 1).ravel()
    )
    chunks = np.full(len(data_mask), PADDING, np.uint16)
    chunks[data_mask] = symbols
    return chunks.reshape(-1, chunk_size), lengths_to_offsets(
        (lengths + padding) // chunk_size
    )
