"""Tests for line and passage deduplication against a sequential single-pass reference."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from starloom.llm import queries, repeated_lines
from starloom.llm.repeated_lines import (
    PARAGRAPH_SEPARATOR,
    DedupConfig,
    normalised,
    remove_repeated_lines,
)
from starloom.storage.scratch import get_application_folder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_corpus,
    generate_prose,
    read_sample_column,
    with_conflicting_columns,
)
from tests.support.comparing import collect_sorted_rows
from tests.support.sessions import settings

FOOTER = "Subscribe to our newsletter"


def deduplicate_lines_reference(texts):
    seen = set()
    for text in texts:
        retained_lines = []
        for line in text.splitlines(keepends=True):
            if len(normalised(line)) < 20 or normalised(line) not in seen:
                retained_lines.append(line)
            seen.add(normalised(line))
        yield "".join(retained_lines)


def deduplicate_windows_reference(documents, window_size):
    seen = set()
    for doc_id, text in documents:
        words, duplicate_indices = text.split(), set()
        for start in range(len(words) - window_size + 1):
            if (window := tuple(words[start : start + window_size])) in seen:
                duplicate_indices.update(range(start, start + window_size))
            seen.add(window)
        yield doc_id, "".join(
            f"{word} " for i, word in enumerate(words) if i not in duplicate_indices
        )


def remove_text_spans(text, spans):
    for start, end in reversed(spans):
        text = text[:start] + text[end:]
    return text


def generate_unpunctuated_words(seed, words):
    return generate_prose(seed, words).replace(".", "").split()


def test_keeps_first_occurrence_of_duplicate_lines(spark, as_if_large):
    rng = random.Random(0)
    lines = [generate_prose(seed, 1 + seed % 12) for seed in range(80)] + [FOOTER] * 30
    lines += ["", "😀 " * 15, f"  {FOOTER.upper()}\t", "Subscribe  to our ｎewsletter"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(6))) for _ in range(200)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        cleaned_df = remove_repeated_lines(
            make_corpus(spark, texts), DedupConfig(min_passage_chars=None)
        )
    assert collect_by_doc_id(cleaned_df, "text") == list(
        deduplicate_lines_reference(texts)
    )


def test_removes_duplicate_passage_within_line(spark):
    sentences = generate_prose(1, 54)
    long_sentence = generate_prose(2, 55).replace(".", "") + "."
    contexts = [
        (generate_prose(10 + i, 13), generate_prose(20 + i, 30)) for i in range(4)
    ]
    passages = [sentences, sentences, long_sentence, long_sentence]
    texts = [
        f"{prefix} {passage} {suffix}"
        for (prefix, suffix), passage in zip(contexts, passages, strict=True)
    ]
    cleaned_texts = collect_by_doc_id(
        remove_repeated_lines(make_corpus(spark, texts)), "text"
    )
    assert cleaned_texts[0::2] == texts[0::2]
    for (prefix, suffix), text in zip(contexts[1::2], cleaned_texts[1::2], strict=True):
        assert text.startswith(prefix) and text.endswith(suffix)
        assert len(text.split()) < 13 + 30 + DedupConfig().clause_words


def test_removes_entire_long_duplicate_at_any_offset(spark, as_if_large):
    texts, expected = [], []
    for i in range(40):
        passage = generate_unpunctuated_words(i, 51 + i % 3)
        prefix = ["😀a¨b", *generate_unpunctuated_words(100 + i, i)]
        suffix = generate_unpunctuated_words(200 + i, 1 + i)
        original = " ".join(
            [
                *generate_unpunctuated_words(300 + i, 7),
                *passage,
                *generate_unpunctuated_words(400 + i, 5),
            ]
        )
        duplicate = " ".join(passage).upper().replace(" ", "\n", i % 4)
        texts += [original, " ".join([*prefix, duplicate, *suffix])]
        expected += [original, " ".join([*prefix, *suffix])]
    long_passage, short_passage = (
        " ".join(generate_unpunctuated_words(500 + words, words)) for words in (51, 50)
    )
    texts += [
        f"a {long_passage} b {long_passage} c",
        f"d {short_passage} e",
        f"f {short_passage} g h",
    ]
    expected += [f"a {long_passage} b c", *texts[-2:]]
    assert (
        collect_by_doc_id(remove_repeated_lines(make_corpus(spark, texts)), "text")
        == expected
    )


def test_matches_duplicate_sentence_runs_across_line_breaks(spark):
    passage = f"{generate_prose(1, 9)}\n\n{generate_prose(2, 9)}"
    texts = [
        f"{generate_prose(10 + i, 9)} {passage} {generate_prose(20 + i, 9)}"
        for i in range(2)
    ]
    texts.append(
        f"{generate_prose(12, 9)} {generate_prose(1, 9)} {generate_prose(2, 9)}\n{generate_prose(22, 9)}"
    )
    expected = [
        texts[0],
        f"{generate_prose(11, 9)} {generate_prose(21, 9)}",
        f"{generate_prose(12, 9)} \n{generate_prose(22, 9)}",
    ]
    assert (
        collect_by_doc_id(remove_repeated_lines(make_corpus(spark, texts)), "text")
        == expected
    )


def test_removes_short_lines_in_long_duplicate_runs_and_duplicate_documents(spark):
    long_run = "\n".join(generate_unpunctuated_words(1, 20))
    short_run = "\n".join(generate_unpunctuated_words(2, 5))
    padded = "Yes." + " " * 90 + "\n" * 90 + "No."
    texts = [
        f"a\n{long_run}\nb",
        f"c\n{long_run}\nd",
        short_run,
        short_run,
        padded,
        padded,
    ]
    expected = [texts[0], "c\nd", short_run, "", padded, padded]
    assert (
        collect_by_doc_id(remove_repeated_lines(make_corpus(spark, texts)), "text")
        == expected
    )


def test_removes_short_line_with_document_frequency_far_above_chance(spark):
    bodies = [generate_prose(seed, 9) + "\nI" * (seed < 15) for seed in range(40)]
    bodies.append(
        "".join(f"Once more\n{generate_prose(seed, 9)}\n" for seed in range(100, 130))
    )
    texts = [f"Read more\n{body}" for body in bodies]
    assert collect_by_doc_id(
        remove_repeated_lines(make_corpus(spark, texts)), "text"
    ) == [texts[0], *bodies[1:]]


def test_preserves_short_coincidental_duplicates(spark):
    texts = [
        f"Yes.\n{generate_prose(seed, 18)} It is so. {generate_prose(seed + 9, 18)}"
        for seed in range(3)
    ]
    assert (
        collect_by_doc_id(remove_repeated_lines(make_corpus(spark, texts)), "text")
        == texts
    )


def test_deduplicates_paragraphs_with_custom_rank(spark):
    texts = [f"{FOOTER}\nnow\n \n\nEnd", f"Start\n\n{FOOTER} now", f"{FOOTER}\nlater"]
    cleaned_df = remove_repeated_lines(
        make_corpus(spark, texts), DedupConfig(PARAGRAPH_SEPARATOR), -col("doc_id")
    )
    assert collect_by_doc_id(cleaned_df, "text") == ["End", *texts[1:]]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    assert (
        collect_by_doc_id(
            remove_repeated_lines(make_corpus(spark, EDGE_CASE_TEXTS[:5])), "text"
        )
        == EDGE_CASE_TEXTS[:5]
    )
    assert remove_repeated_lines(make_corpus(spark, [])).collect() == []
    texts = [FOOTER, FOOTER, f"﻿a\n{FOOTER}", f"{FOOTER}\n" * 30_000, f"{FOOTER}\nb"]
    documents_df = make_corpus(spark, texts, [1, 1, 2, 2, None])
    cleaned_df = remove_repeated_lines(
        with_conflicting_columns(documents_df, "removed_spans", "rank", "identity")
    )
    assert cleaned_df.columns == [
        "doc_id",
        "text",
        "rank",
        "identity",
        "a.b",
        "removed_spans",
    ]
    expected = [(1, FOOTER), (1, FOOTER), (2, ""), (2, "﻿a\n"), (None, "b")]
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == expected


def test_applying_removed_spans_reproduces_cleaned_text(spark, sample_tables):
    texts = read_sample_column(sample_tables, "documents", "doc_id", "text")
    rows = queries.deduplicated_lines(spark, sample_tables).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    first_id_by_text = {
        text: doc_id for doc_id, text in sorted(texts.items(), reverse=True)
    }
    for row in rows:
        original = texts[row.doc_id]
        assert row.text == remove_text_spans(original, row.removed_spans)
        assert row.removed_chars == len(original) - len(row.text)
        if first_id_by_text[original] != row.doc_id:
            assert all(len(normalised(line)) < 20 for line in row.text.split("\n"))


def test_fast_path_produces_same_digests_without_per_unit_normalisation(monkeypatch):
    plain_text = (
        f"{generate_prose(1, 90)}\nÉté {' '.join(generate_unpunctuated_words(2, 70))}"
    )
    expected = [
        digest
        for digest, *_ in DedupConfig().of(plain_text.upper().replace(" ", " \t"))
    ]
    monkeypatch.setattr(
        repeated_lines, "normalised", normalise_spy := Mock(wraps=normalised)
    )
    assert [digest for digest, *_ in DedupConfig().of(plain_text)] == expected
    assert len(expected) == 16 and normalise_spy.call_count == 0


def test_deletes_unit_digest_files_before_computing_windows(spark, monkeypatch):
    scratch_dir = Path(get_application_folder(spark))
    original_repeated_windows = repeated_lines._repeated_windows
    existing_files = set(scratch_dir.rglob("part-*.parquet"))
    stored_columns = set()

    def repeated_windows_spy(*args):
        for part_file in set(scratch_dir.rglob("part-*.parquet")) - existing_files:
            stored_columns.update(pq.read_schema(part_file).names)
        return original_repeated_windows(*args)

    monkeypatch.setattr(repeated_lines, "_repeated_windows", repeated_windows_spy)
    assert collect_by_doc_id(
        remove_repeated_lines(make_corpus(spark, [FOOTER, FOOTER])), "text"
    ) == [FOOTER, ""]
    assert "start" in stored_columns and "digest_high" not in stored_columns


def test_compares_individual_windows_only_at_duplicate_passage_boundaries(
    spark, monkeypatch
):
    window_count = spark.sparkContext.accumulator(0)
    original_windows = repeated_lines.windows

    def windows_spy(texts, window_ranges, words):
        result = original_windows(texts, window_ranges, words)
        window_count.add(len(result["row"]))
        return result

    monkeypatch.setattr(repeated_lines, "windows", windows_spy)
    passage = " ".join(generate_unpunctuated_words(1, 2000))
    texts = [f"before{i} {passage} after{i}" for i in range(10)]
    expected = [texts[0], *[f"before{i} after{i}" for i in range(1, 10)]]
    assert (
        collect_by_doc_id(remove_repeated_lines(make_corpus(spark, texts)), "text")
        == expected
    )
    assert 0 < window_count.value < 100 * len(texts)


@pytest.mark.parametrize("batch_rows", ["2", "1000"])
def test_window_deduplication_matches_reference_for_overlapping_and_edited_copies(
    spark, batch_rows
):
    rng = random.Random(0)
    source_words = generate_unpunctuated_words(1, 900)
    documents = []
    for doc_id in [*range(80), None]:
        start = rng.randrange(850)
        words = [
            word if rng.random() > 0.03 else "edited"
            for word in source_words[start : start + 90]
        ]
        documents.append(
            (doc_id, " ".join([f"own{doc_id}", *words * rng.choice([1, 2]), ""]))
        )
    expected = list(deduplicate_windows_reference(documents, 9))
    edge_case_rows = [(0, None), (1, ""), (None, None), (2, " \n")]
    ids, texts = zip(*documents, *documents[::4], *edge_case_rows, strict=True)
    windows_only_config = DedupConfig(clause_words=200, window_words=9)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        cleaned_df = remove_repeated_lines(
            make_corpus(spark, texts, ids), windows_only_config
        )
    actual = Counter((row.doc_id, row.text) for row in cleaned_df.collect())
    assert actual == Counter([*expected, *expected[::4], *edge_case_rows])
