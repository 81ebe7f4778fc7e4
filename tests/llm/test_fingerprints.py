"""Test closed syncmers against a reference implementation, and fingerprint-based matching."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from starloom.llm.__main__ import main
from starloom.llm.fingerprints import (
    SMER_SIZE,
    KMER_SIZE,
    fingerprint,
    jaccard_similarity,
    find_shared_passages,
)
from starloom.llm.queries import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_or_shuffle,
    collect_by_doc_id,
    make_corpus,
    generate_prose,
    with_conflicting_columns,
    split_words,
)


def spark_hash(words):
    digest = 42
    for word in words:
        digest = xxh64_intdigest(word.encode(), digest)
    return digest - (digest >> 63 << 64)


def closed_syncmers(words, kmer_size, smer_size):
    for start in range(len(words) - kmer_size + 1):
        kmer = words[start : start + kmer_size]
        smer_hashes = [
            spark_hash(kmer[i : i + smer_size])
            for i in range(kmer_size - smer_size + 1)
        ]
        if min(smer_hashes) in (smer_hashes[0], smer_hashes[-1]):
            yield spark_hash(kmer), start, start + kmer_size


def compare_fingerprints(spark, left, right):
    left_df = fingerprint(make_corpus(spark, [left]).withColumn("other", lit(right)))
    renamed_df = left_df.withColumnsRenamed(
        {"anchors": "left_anchors", "fingerprint": "left_hashes"}
    )
    pair_df = fingerprint(renamed_df, "other")
    return pair_df.select(
        jaccard_similarity("left_hashes", "fingerprint"),
        find_shared_passages("left_anchors", "anchors"),
    ).first()


@pytest.mark.parametrize(("kmer", "inner"), [(KMER_SIZE, SMER_SIZE), (9, 1), (4, 3)])
def test_anchors_match_closed_syncmers(spark, kmer, inner):
    texts = [generate_prose(1, 40), generate_prose(2, 20_000), "tie " * 30]
    anchors_by_doc = collect_by_doc_id(
        fingerprint(make_corpus(spark, texts), kmer=kmer, inner=inner), "anchors"
    )
    for text, anchors in zip(texts, anchors_by_doc, strict=True):
        assert list(map(tuple, anchors)) == list(
            closed_syncmers(split_words(text), kmer, inner)
        )


def test_passage_anchors_are_context_independent(spark):
    passages = [
        generate_prose(seed, 2 * KMER_SIZE - SMER_SIZE - 1) for seed in range(50)
    ]
    padded_passages = [
        f"{generate_prose(100 + i, i)} {text} {generate_prose(99, 7)}"
        for i, text in enumerate(passages)
    ]
    hashes = collect_by_doc_id(
        fingerprint(make_corpus(spark, passages + padded_passages)), "fingerprint"
    )
    for passage_hashes, padded_hashes in zip(hashes[:50], hashes[50:], strict=True):
        assert passage_hashes and set(passage_hashes) <= set(padded_hashes)


def test_handles_edge_cases_and_conflicting_columns(spark):
    result_df = fingerprint(
        with_conflicting_columns(
            make_corpus(spark, EDGE_CASE_TEXTS), "anchors", "FINGERPRINT"
        )
    )
    assert result_df.columns == ["doc_id", "text", "a.b", "anchors", "fingerprint"]
    assert [bool(hashes) for hashes in collect_by_doc_id(result_df, "fingerprint")] == [
        False
    ] * 3 + [True] * 3
    duplicates = fingerprint(make_corpus(spark, ["a b"] * 3, [None, 1, 1])).collect()
    assert (
        len(duplicates) == 3
        and len({tuple(row.fingerprint) for row in duplicates}) == 1
    )
    assert fingerprint(make_corpus(spark, [])).count() == 0


def test_text_without_spaces_has_anchors_throughout(spark):
    text = "".join(chr(0x4E00 + i * 37 % 5000) for i in range(400))
    assert (
        len(collect_by_doc_id(fingerprint(make_corpus(spark, [text])), "anchors")[0])
        > 100
    )


def test_locates_moved_passage_in_both_texts(spark):
    passage = generate_prose(1, 100)
    left = f"{generate_prose(2, 30)} {passage} {generate_prose(3, 70)}"
    right = f"{generate_prose(4, 100)} {passage}"
    similarity, [(start, end, right_start)] = compare_fingerprints(spark, left, right)
    assert 0.2 < similarity < 0.45
    assert 30 <= start < 35 and 125 < end <= 130 and right_start == start + 70


def test_similarity_of_identical_unrelated_and_empty_texts(spark):
    assert (
        compare_fingerprints(spark, generate_prose(1, 50), generate_prose(1, 50))[0]
        == 1
    )
    assert tuple(
        compare_fingerprints(spark, generate_prose(1, 50), generate_prose(2, 50))
    ) == (0, [])
    assert tuple(compare_fingerprints(spark, None, "")) == (1, [])
    assert tuple(compare_fingerprints(spark, generate_prose(1, 50), "")) == (0, [])


def test_plan_has_no_python_udfs_or_shuffles(spark, sample_tables):
    assert_no_python_or_shuffle(
        fingerprint(read_table(spark, sample_tables, "documents"))
    )


def test_cli_writes_one_row_per_document(spark, sample_tables, tmp_path):
    main(["fingerprints", sample_tables, str(tmp_path / "out")])
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert output_df.count() == read_table(spark, sample_tables, "documents").count()
