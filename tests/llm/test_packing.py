"""Tests that splitting and packing emit every token exactly once and use few sequences."""

from __future__ import annotations

import math
import random
import struct
import zlib
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starloom.llm import queries
from starloom.llm.packing import Packer, assemble_sequences, pack_best_fit
from starloom.llm.pieces import tokenize_into_pieces
from starloom.llm.tokenizer import get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    generate_prose,
    read_sample_column,
    with_conflicting_columns,
)

FILE = get_tokenizer_path(queries.TOKENIZER_FILE)
REFERENCE_TOKENIZER = Tokenizer.from_file(FILE)


def encode_with_eos(text):
    return [*REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids, 2]


def get_validated_sequence_lengths(pieces, capacity):
    """Return each sequence's length, asserting that it has no gaps and is within capacity."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: (piece.offset, piece.length or 0)):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length or 0
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


def make_lengths_df(spark, lengths):
    return spark.createDataFrame(pa.table({"length": pa.array(lengths, pa.int64())}))


@given(st.lists(st.integers(0, 20), min_size=1, max_size=40))
def test_best_fit_matches_linear_search_reference(sizes):
    bin_loads = []
    for size in sorted(sizes, reverse=True):
        if candidate_loads := [load for load in bin_loads if load + size <= 20]:
            bin_loads[bin_loads.index(max(candidate_loads))] += size
        else:
            bin_loads.append(size)
    packed = pack_best_fit(
        pa.table({"item": range(len(sizes)), "size": sizes}), 20
    ).to_pylist()
    assert sorted(row["fill"] for row in packed if row["item"] == row["bin"]) == sorted(
        bin_loads
    )


def test_merges_underfilled_bins_across_groups(spark):
    lengths = random.Random(0).choices(range(1, 12), k=300)
    pieces = Packer(100, group_items=8).pack(make_lengths_df(spark, lengths)).collect()
    assert sorted(piece.length for piece in pieces) == sorted(lengths)
    assert len(get_validated_sequence_lengths(pieces, 100)) <= 25 < 300 / 8


def test_packing_terminates_when_bins_cannot_merge(spark):
    pieces = (
        Packer(100, group_items=10).pack(make_lengths_df(spark, [60] * 50)).collect()
    )
    assert get_validated_sequence_lengths(pieces, 100) == [60] * 50


def test_handles_edge_case_pieces_and_conflicting_columns(spark):
    edge_case_df = with_conflicting_columns(
        make_lengths_df(spark, [None, 0, 5, 5, 10]), "item", "size", "bin", "offset"
    )
    packed_df = Packer(10).pack(edge_case_df)
    assert packed_df.columns == [
        "length",
        "item",
        "size",
        "bin",
        "a.b",
        "sequence_id",
        "offset",
    ]
    assert packed_df.count() == 5 and get_validated_sequence_lengths(
        packed_df.collect(), 10
    ) == [10, 10]
    assert (
        Packer(10)
        .pack(tokenize_into_pieces(make_corpus(spark, []), FILE, 10, 2))
        .collect()
        == []
    )
    with pytest.raises(Exception, match="longer than 10"):
        Packer(10).pack(make_lengths_df(spark, [11]))


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" a" * size for size in (30, 31, 32, 63)),
        generate_prose(1, 200),
    ]
    pieces_df = tokenize_into_pieces(
        with_conflicting_columns(make_corpus(spark, texts), "ids", "piece"), FILE, 32, 2
    )
    pieces_by_doc_id = defaultdict(dict)
    for sequence in assemble_sequences(Packer(32).pack(pieces_df)).collect():
        ids = struct.unpack(f"<{len(sequence.ids) // 4}I", sequence.ids)
        for offset, length, doc_id, piece in sequence.pieces:
            pieces_by_doc_id[doc_id][piece] = ids[offset : offset + length]
    for doc_id, text in enumerate(texts):
        parts = [
            pieces_by_doc_id[doc_id][piece]
            for piece in range(len(pieces_by_doc_id[doc_id]))
        ]
        assert [token for part in parts for token in part] == encode_with_eos(text)
        assert parts[0] and all(len(part) == 32 for part in parts[1:])


def test_packs_every_row_with_null_or_duplicate_id(spark):
    pieces_df = queries.training_pieces(
        make_corpus(spark, ["one two"] * 3, [None, 1, 1])
    )
    assert get_validated_sequence_lengths(
        Packer(1024).pack(pieces_df).collect(), 1024
    ) == [9]


def test_packed_pieces_query_matches_reference_on_sample(spark, sample_tables):
    expected = []
    for doc_id, text in read_sample_column(
        sample_tables, "documents", "doc_id", "text"
    ).items():
        ids = encode_with_eos(text)
        for piece, end in enumerate(reversed(range(len(ids), 0, -1024))):
            part = ids[max(end - 1024, 0) : end]
            checksum = zlib.crc32(struct.pack(f"<{len(part)}I", *part))
            expected.append((doc_id, piece, end - len(part), len(part), checksum))
    pieces = queries.packed_pieces(spark, sample_tables).collect()
    assert sorted(piece[:5] for piece in pieces) == expected
    sequence_lengths = get_validated_sequence_lengths(pieces, 1024)
    assert len(sequence_lengths) <= 1.02 * math.ceil(sum(sequence_lengths) / 1024)
