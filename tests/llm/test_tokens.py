"""Tests that token counts and IDs match the `tokenizers` library."""

from __future__ import annotations

import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starloom.llm import queries
from starloom.llm.pieces import CachedWordEncoder
from starloom.llm.token_counts import TokenCounter, count_tokens
from starloom.llm.tokenizer import ByteLevelTokenizer, get_tokenizer_path
from starloom.llm.transducer import CountingTransducer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_corpus,
    generate_prose,
    read_sample_column,
    with_conflicting_columns,
)

FILE = get_tokenizer_path(queries.TOKENIZER_FILE)
REFERENCE_TOKENIZER = Tokenizer.from_file(FILE)
COUNTER = TokenCounter(ByteLevelTokenizer(FILE), chunk_bytes=5, lanes=7)
ENCODER = CachedWordEncoder(ByteLevelTokenizer(FILE))

FRAGMENTS = [
    "a",
    "the",
    "'",
    "'s",
    "re",
    "ll",
    "d",
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    " ",
]
FRAGMENTS += ["1", "½", "é", "漢", "😀", "!", "==", "\x00", "<|endoftext|>", "<|end"]
TEXT_STRATEGY = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=14
).map("".join)


def get_reference_token_ids(texts):
    encodings = REFERENCE_TOKENIZER.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def get_reference_token_counts(texts):
    return list(map(len, get_reference_token_ids(texts)))


@settings(deadline=None, max_examples=400)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=5))
def test_counts_and_ids_match_reference_regardless_of_chunk_boundaries(texts):
    assert COUNTER.count(pa.array(texts)).tolist() == get_reference_token_counts(texts)
    expected_bytes = [
        struct.pack(f"<{len(ids)}I", *ids) for ids in get_reference_token_ids(texts)
    ]
    assert ENCODER.encode(pa.array(texts)).to_pylist() == expected_bytes


def test_counts_tokens_in_words_spanning_many_chunks():
    dna_sequence = "".join(random.Random(0).choices("ACGT", k=30_000))
    texts = [
        "x" + "a" * 50_000,
        "ab" * 9_000,
        "=" * 9_999,
        " " * 5_000 + "x",
        "007" * 4_000,
    ]
    texts.append(dna_sequence)
    counter = TokenCounter(ByteLevelTokenizer(FILE), lanes=300)
    assert counter.count(pa.array(texts)).tolist() == get_reference_token_counts(texts)


def test_mid_word_state_eviction_preserves_counts():
    counter = TokenCounter(ByteLevelTokenizer(FILE), chunk_bytes=16, lanes=8)
    counter.transducer = CountingTransducer(counter.tokenizer.merges(), max_states=10)
    texts = [generate_prose(seed, 200).replace(" ", "", 50) for seed in range(3)]
    assert counter.count(pa.array(texts)).tolist() == get_reference_token_counts(texts)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 500) * 400]
    counts_df = count_tokens(
        with_conflicting_columns(make_corpus(spark, texts), "n_tokens"), FILE
    )
    assert counts_df.columns == ["doc_id", "text", "a.b", "n_tokens"]
    assert collect_by_doc_id(counts_df, "n_tokens") == get_reference_token_counts(texts)
    duplicates_df = count_tokens(
        make_corpus(spark, ["one two"] * 3, [None, 1, 1]), FILE
    )
    assert [row.n_tokens for row in duplicates_df.collect()] == [2, 2, 2]
    assert count_tokens(make_corpus(spark, []), FILE).collect() == []


def test_rejects_unsupported_tokenizer_types():
    with pytest.raises(ValueError, match="not a byte-level BPE"):
        ByteLevelTokenizer(get_tokenizer_path("word_bpe_49k.json"))


def test_token_counts_query_matches_reference_on_sample(spark, sample_tables):
    texts = read_sample_column(sample_tables, "documents", "doc_id", "text")
    expected = [
        (doc_id, len(texts[doc_id].encode()), count, count > 1024)
        for doc_id, count in zip(
            texts, get_reference_token_counts(texts.values()), strict=True
        )
    ]
    assert (
        sorted(map(tuple, queries.token_counts(spark, sample_tables).collect()))
        == expected
    )
