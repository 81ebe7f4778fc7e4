"""Test the license scan against a brute-force check of every rule and every pair of matches."""

from __future__ import annotations

import random
import re

from hypothesis import Phase, find, settings
from hypothesis import strategies as st

from starloom.llm import queries
from starloom.llm.license_rules import RULES
from starloom.llm.license_scan import scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_no_python_or_shuffle,
    collect_by_doc_id,
    make_corpus,
    read_sample_column,
    with_conflicting_columns,
)

MENTIONS = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
NOTICES = {
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "CC BY-NC-SA, or CC-BY": ["cc-by", "cc-by-nc-sa"],
    "Creative Commons Attribution-ShareAlike 4.0": ["cc-by-sa"],
    "See the GNU Lesser General Public License.": ["lgpl"],
    "SPDX-License-Identifier: Apache-2.0 WITH LLVM-exception": ["apache-llvm"],
    "The 3-clause BSD license. All rights reserved.": ["bsd-3-clause", "proprietary"],
    "Permission is hereby granted, free of\n * charge, to any person obtaining": [
        "mit"
    ],
    "Ein Haus mit Garten; permit licenses; Apache helicopters": [],
}


def split_license_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def all_detections(text):
    normalized = f" {' '.join(split_license_words(text))} "
    detections = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            rule_index,
        )
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(f" (?:{rule.pattern})(?= )", normalized)
    ]

    def suppresses(left, right):
        priority_diff = RULES[left[2]].priority - RULES[right[2]].priority
        if priority_diff:
            return priority_diff > 0 and left[0] < right[1] and right[0] < left[1]
        if left[:2] == right[:2]:
            return left[2] < right[2]
        return left[0] <= right[0] and right[1] <= left[1]

    return sorted(
        (*detection, any(suppresses(other, detection) for other in detections))
        for detection in detections
    )


def get_example_phrases(rule):
    """Generate example phrases that match a rule's pattern."""
    phrases = []
    find(
        st.tuples(
            st.from_regex(rule.pattern.replace(r"\S+", "x"), fullmatch=True),
            st.integers(),
        ),
        lambda example: phrases.append(example[0]) or len(phrases) > 8,
        settings=settings(database=None, phases=[Phase.generate]),
        random=random.Random(0),
    )
    return sorted(set(phrases))


def test_detections_match_brute_force(spark):
    phrases = []
    for rule in RULES:
        for phrase in get_example_phrases(rule):
            assert rule.keyword in phrase.split() and split_license_words(
                phrase
            ) == phrase.split(" "), rule
            phrases.append(phrase)
    rng = random.Random(0)
    words = "cc by nc sa creative commons attribution sharealike gnu gpl 3 clause bsd license mit"
    texts = [" ".join(rng.choices(phrases, k=6)) for _ in range(200)]
    texts += [" ".join(rng.choices(words.split(), k=400)) for _ in range(40)]
    texts += [*phrases, *NOTICES]
    detections_by_doc = collect_by_doc_id(
        scan_licenses(make_corpus(spark, texts)), "detections"
    )
    for text, detections in zip(texts, detections_by_doc, strict=True):
        actual = sorted(
            (match.start, match.end, match.rule, match.suppressed)
            for match in detections
        )
        assert actual == all_detections(text)


def test_common_notices_get_most_specific_label(spark):
    assert collect_by_doc_id(
        scan_licenses(make_corpus(spark, list(NOTICES))), "licenses"
    ) == list(NOTICES.values())


def test_handles_edge_cases_and_conflicting_columns(spark):
    result_df = scan_licenses(
        with_conflicting_columns(
            make_corpus(spark, [*EDGE_CASE_TEXTS, "CC BY-SA " * 10_000]), "n_words"
        )
    )
    assert result_df.columns[2:] == [
        "a.b",
        "n_words",
        "detections",
        "licenses",
        "confidence",
    ]
    assert collect_by_doc_id(result_df, "n_words") == [0, 0, 0, 1, 3, 3000, 30_000]
    assert collect_by_doc_id(result_df, "licenses") == [[]] * 6 + [["cc-by-sa"]]
    assert collect_by_doc_id(result_df, "confidence") == [0] * 6 + [0.75]
    duplicates_df = scan_licenses(make_corpus(spark, ["MIT License"] * 3, [None, 1, 1]))
    assert [row.licenses for row in duplicates_df.collect()] == [["mit"]] * 3
    assert scan_licenses(make_corpus(spark, [])).collect() == []


def test_license_findings_query_on_sample_data(spark, sample_tables):
    assert_no_python_or_shuffle(
        scan_licenses(queries.read_table(spark, sample_tables, "documents"))
    )
    texts = read_sample_column(sample_tables, "documents", "doc_id", "text")
    rows = queries.license_findings(spark, sample_tables).collect()
    assert len(rows) == len(texts) and any(
        row.labels != row.base_labels for row in rows
    )
    for row in rows:
        words = split_license_words(texts[row.doc_id])
        labels_by_position = {
            i: label
            for phrase, label in MENTIONS.items()
            for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.split()
        }
        labels = sorted(set(labels_by_position.values()))
        span = min(labels_by_position, default=None), max(
            labels_by_position, default=None
        )
        assert row[1:6] == (
            len(words),
            len(labels_by_position),
            *span,
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(",")) and 0 <= row.score <= 1
