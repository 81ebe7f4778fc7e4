"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    floor,
    greatest,
    length,
    lit,
    make_valid_utf8,
    sequence,
    substring,
)
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from starloom.llm.tokenizer import ByteLevelTokenizer, bytes_to_unicode
from starloom.llm.workers import ship_library, iter_text_slices

# Token ids are little-endian uint32 values, which data loaders can memory-map directly.
ID_BYTES = 4


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_file: str, max_length: int, eos_token_id: int
) -> DataFrame:
    """Tokenize each `text`, append `eos_token_id`, and split into pieces of at most `max_length`.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and
    the binary `ids`. Only a document's first piece can be shorter than `max_length`, so its EOS
    token always has a full context. An empty or null text yields one piece with just the EOS token.
    Rows are encoded independently, even with null or duplicate ids; other columns are ignored.
    """
    spark = documents.sparkSession
    encoder = spark.sparkContext.broadcast(
        CachedWordEncoder(ByteLevelTokenizer(tokenizer_file))
    )
    ship_library(spark)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Token ids use more memory than their text, so yield each slice before encoding the next.
        for batch in batches:
            offset = 0
            for (texts,) in iter_text_slices(batch["text"]):
                ids = encoder.value.encode(texts)
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"].slice(offset, len(ids)), "ids": ids}
                )
                offset += len(ids)

    schema = StructType([documents.schema["doc_id"]]).add("ids", "binary")
    num_tokens = (length("ids") / ID_BYTES).cast("long")
    last_piece = floor((num_tokens - 1) / max_length).cast("int")
    end = num_tokens - (last_piece - col("piece")).cast("long") * max_length
    start = greatest(end - max_length, lit(0))
    byte_offset, byte_count = (
        (value * ID_BYTES).cast("int") for value in (start, end - start)
    )
    return (
        documents.select("doc_id", make_valid_utf8("text").alias("text"))
        .mapInArrow(encode_batches, schema)
        .withColumn("ids", concat("ids", lit(_pack_ids([eos_token_id]))))
        .withColumn("piece", explode(sequence(lit(0), last_piece)))
        .select(
            "doc_id",
            "piece",
            start.alias("start"),
            (end - start).alias("length"),
            substring("ids", byte_offset + 1, byte_count).alias("ids"),
        )
    )


@dataclass
class CachedWordEncoder:
    """Encoder that matches the `tokenizers` library's output, calling it only on cache misses."""

    tokenizer: ByteLevelTokenizer
    remembered_words: int = 500_000

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids as packed bytes. Texts must be non-null."""
        split = self.tokenizer.split(texts)
        word_offsets = np.flatnonzero(np.append(True, split.ends_word))
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(split.data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
        dict_encoded = words.dictionary_encode()
        unique_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ids = pa.array(map(self._word_ids.__getitem__, unique_words), pa.binary()).take(
            dict_encoded.indices
        )
        ids_per_text = pa.LargeListArray.from_arrays(
            np.searchsorted(word_offsets, split.offsets), ids
        )
        return pc.binary_join(ids_per_text, b"")

    @cached_property
    def _word_ids(self) -> _WordIdCache:
        return _WordIdCache(self.tokenizer, self.remembered_words)


class _WordIdCache(dict):
    """Bounded cache of packed token ids by word.

    Frequent words tend to appear early, so a full cache is cleared only occasionally.
    """

    def __init__(self, tokenizer: ByteLevelTokenizer, capacity: int) -> None:
        self._model = Tokenizer.from_str(tokenizer.definition).model
        self._special_ids = tokenizer.special_ids
        self._capacity = capacity
        self._misses = 0

    def __missing__(self, word: bytes) -> bytes:
        if word in self._special_ids:
            return _pack_ids([self._special_ids[word]])
        ids = _pack_ids(
            [token.id for token in self._model.tokenize(bytes_to_unicode(word))]
        )
        self._misses += 1
        if self._misses % (10 * self._capacity) == 0:
            self.clear()
        if len(self) < self._capacity:
            self[word] = ids
        return ids


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
