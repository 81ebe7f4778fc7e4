"""Tests for secret scanning against Python regexes and entropy recomputed for each window."""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col

from starloom.llm import queries
from starloom.llm.secret_scan import (
    CHARACTER_CLASSES,
    PATTERN_KINDS,
    peak_entropy,
    redact_secrets,
    scan_secrets,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_or_shuffle,
    collect_by_doc_id,
    make_corpus,
    read_sample_column,
    with_conflicting_columns,
)

# All keys and passwords in this file are fake test values.
BASE64_KEY = "q7Zp2Lx9Vb4Nc8Kd1Rf6Tg3Hj5Mw0YsE"
HEX_KEY = "9f3c7a1e5b8d2c604f7e1a9b3d5c8e20"
ACCESS_KEY = "AKIA" + "Q7" * 8

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


def find_pattern_spans(text):
    matches_by_kind = [
        [
            match
            for match in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
            if len(match[2]) >= 6
        ],
        [match for match in re.finditer("AKIA[A-Z0-9]+", text) if len(match[0]) >= 20],
        [match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 24],
    ]
    spans = [
        (match.start(), kind_index, match.end())
        for kind_index, matches in enumerate(matches_by_kind)
        for match in matches
    ]
    return [
        (PATTERN_KINDS[kind_index], start, end)
        for start, kind_index, end in sorted(spans)
    ]


def entropy(window):
    return -sum(
        n / len(window) * math.log2(n / len(window)) for n in Counter(window).values()
    )


def detect_secret_kinds(spark, texts, **options):
    findings = collect_by_doc_id(
        scan_secrets(make_corpus(spark, texts), **options), "secrets"
    )
    return [{secret.kind for secret in secrets} for secrets in findings]


def test_pattern_findings_match_python_regexes(spark):
    parts = [
        "Token",
        "api_key",
        "APIKEY",
        "secret",
        "toKen",
        "=",
        " : ",
        '"',
        "'",
        " ",
        "😀",
    ]
    parts += [
        "abc",
        "hunter22",
        "\n",
        "AKIA",
        ACCESS_KEY,
        HEX_KEY,
        HEX_KEY[:23],
        "passwd=",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(400)]
    texts += ["secret=token: abcdefg", "é token=abcdef " * 5000]
    findings = collect_by_doc_id(scan_secrets(make_corpus(spark, texts)), "secrets")
    for text, secrets in zip(texts, findings, strict=True):
        assert [
            s[:3] for s in secrets if s.kind in PATTERN_KINDS
        ] == find_pattern_spans(text)
        assert [s.start for s in secrets] == sorted(s.start for s in secrets)


@pytest.mark.parametrize(
    "each", CHARACTER_CLASSES, ids=lambda char_class: char_class.kind
)
def test_incremental_peak_entropy_matches_max_window_entropy(spark, each):
    rng, window_size = random.Random(0), each.window
    texts = [
        "".join(
            rng.choices(
                each.alphabet[: rng.randint(1, 66)], k=window_size + rng.randrange(60)
            )
        )
        for _ in range(100)
    ]
    texts.append(each.alphabet[0] * window_size)
    peaks_df = make_corpus(spark, texts).withColumn(
        "peak", peak_entropy(col("text"), each)
    )
    expected = [
        max(entropy(t[i : i + window_size]) for i in range(len(t) - window_size + 1))
        for t in texts
    ]
    assert collect_by_doc_id(peaks_df, "peak") == pytest.approx(expected, abs=1e-9)


def test_entropy_detects_keys_missed_by_patterns(spark):
    padded = "A" * 200 + BASE64_KEY + "A" * 200
    kinds = detect_secret_kinds(
        spark, [f"use {BASE64_KEY} here", padded, HEX_KEY.upper()]
    )
    assert kinds == [{"entropy_base64"}, {"entropy_base64"}, {"entropy_hex"}]


def test_detects_random_keys_with_high_recall(spark):
    rng = random.Random(0)
    keys = [
        "".join(rng.choices(c.alphabet, k=40))
        for c in CHARACTER_CLASSES
        for _ in range(200)
    ]
    assert sum(map(bool, detect_secret_kinds(spark, keys))) >= 0.99 * len(keys)


def test_redacts_short_and_lowercase_keys(spark):
    # The keys are randomly generated test values.
    rng = random.Random(0)
    lowercase = string.ascii_lowercase + string.digits
    mixed_case = string.ascii_letters + string.digits
    key_specs = [
        (mixed_case, 16, 0.97),
        (mixed_case, 22, 0.99),
        (lowercase, 16, 0.9),
        (lowercase, 24, 0.98),
    ]
    key_specs += [(lowercase, 32, 0.99), (lowercase, 40, 0.99)]
    keys = [
        "".join(rng.choices(chars, k=k))
        for chars, k, _ in key_specs
        for _ in range(500)
    ]
    redacted = collect_by_doc_id(
        redact_secrets(make_corpus(spark, [f"use {key} here" for key in keys])), "text"
    )
    for i, (_, _, min_recall) in enumerate(key_specs):
        assert (
            redacted[500 * i : 500 * (i + 1)].count("use [SECRET] here")
            >= min_recall * 500
        )


def test_ignores_key_length_words_identifiers_and_numbers(spark):
    non_secrets = [
        "uncopyrightables",
        "ThreadingTCPServer",
        "base64decodestring",
        "31415_92653_58970",
    ]
    assert not any(detect_secret_kinds(spark, non_secrets))


def test_allow_list_suppresses_false_positives(spark):
    non_secrets = [
        "TheQuickBrownFoxJumpsOverLazyDogs",
        "org/v2/blog/2024/how-to-pack-a-box-with-five-dozen-jugs",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        f"{BASE64_KEY}EXAMPLE",
        f"sha256-{BASE64_KEY}",
        "QuickBrownFoxJumpsOverLazyDogs" * 2000,
    ]
    assert not any(detect_secret_kinds(spark, non_secrets))
    assert all(detect_secret_kinds(spark, non_secrets, allow_list=()))


def test_redacts_only_secret_values(spark):
    texts = [f'😀 token = "{HEX_KEY}" and {BASE64_KEY}.', ACCESS_KEY, *EDGE_CASE_TEXTS]
    redacted_df = redact_secrets(make_corpus(spark, texts))
    expected = ['😀 token = "[SECRET]" and [SECRET].', "[SECRET]", *EDGE_CASE_TEXTS]
    assert collect_by_doc_id(redacted_df, "text") == expected
    assert not any(detect_secret_kinds(spark, expected))


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    scanned_df = scan_secrets(
        with_conflicting_columns(
            make_corpus(spark, [ACCESS_KEY] * 3, [None, 1, 1]), "secrets"
        )
    )
    assert scanned_df.columns == ["doc_id", "text", "a.b", "secrets"]
    assert [list(map(tuple, row.secrets)) for row in scanned_df.collect()] == [
        [("access", 0, 20, 0)]
    ] * 3
    assert scan_secrets(make_corpus(spark, [])).collect() == []


def test_secret_findings_query_matches_reference_on_sample(spark, sample_tables):
    assert_no_python_or_shuffle(
        scan_secrets(queries.read_table(spark, sample_tables, "documents"))
    )
    texts = read_sample_column(sample_tables, "documents", "doc_id", "text")
    rows = queries.secret_findings(spark, sample_tables).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        spans = find_pattern_spans(texts[row.doc_id])
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row.spans.split(","))
