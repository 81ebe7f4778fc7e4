"""Tests for batched word windows and anchors against a naive per-window reference."""

from __future__ import annotations

import random
import re
import sys

import pyarrow as pa
import pytest

from starloom.llm.word_windows import find_anchors, normalised, windows

SPACES = [chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace()]
# Synthetic words that differ only in case, Unicode form or trailing bytes.
WORDS = [
    "a",
    "a\0",
    "ß",
    "SS",
    "ﬁ",
    "a¨b",
    "😀",
    "eightish",
    "eightisher",
    "EIGHTISHES",
]


def make_mixed_texts() -> list[str]:
    rng = random.Random(0)
    texts = ["", " \n", "same " * 70]
    for space in SPACES * 3:
        words = rng.choices(rng.sample(WORDS, 2), k=rng.randrange(70))
        text = "".join(word + rng.choice([" ", space, f" {space} "]) for word in words)
        texts += [text, space + text.rstrip().upper()]
    return texts


def iter_reference_windows(texts: list[str], words: int):
    for row, text in enumerate(texts):
        matches = list(re.finditer(r"\S+[^\S\r\n]*", text))
        for index in range(len(matches) - words + 1):
            window = matches[index : index + words]
            content = tuple(normalised(word[0]) for word in window)
            yield row, index, window[0].start(), window[-1].end(), content


@pytest.mark.parametrize("words", [1, 4, 51])
def test_window_digests_match_iff_normalised_words_match(words):
    texts = make_mixed_texts()
    rows, _, starts, ends, contents = map(
        list, zip(*iter_reference_windows(texts, words), strict=True)
    )
    window_ranges = pa.array(
        [[{"start": 0, "end": rows.count(row)}] for row in range(len(texts))]
    )
    actual = {
        name: values.tolist()
        for name, values in windows(texts, window_ranges, words).items()
    }
    assert (actual["row"], actual["start"], actual["end"]) == (rows, starts, ends)
    pairs = set(zip(contents, actual["digest"], strict=True))
    assert (
        len(pairs) == len(set(contents)) == len(set(actual["digest"])) < len(contents)
    )


@pytest.mark.parametrize("words", [1, 4, 51])
def test_duplicate_windows_share_anchor_but_have_separate_entries(words):
    texts = make_mixed_texts()
    contents = {
        (row, index): content
        for row, index, *_, content in iter_reference_windows(texts, words)
    }
    anchors = find_anchors(texts, words)
    anchor_by_content = {}
    columns = [anchors[name].tolist() for name in ("row", "digest", "start", "end")]
    for row, digest, start, end in zip(*columns, strict=True):
        entry_contents = [contents.pop((row, index)) for index in range(start, end)]
        assert len(set(entry_contents)) == len(entry_contents)
        assert all(
            anchor_by_content.setdefault(content, digest) == digest
            for content in entry_contents
        )
    assert not contents


@pytest.mark.parametrize("words", [1, 4, 51])
def test_anchor_entry_content_hash_and_span_match_its_windows(words):
    texts = make_mixed_texts()
    reference_windows = {
        (row, index): rest for row, index, *rest in iter_reference_windows(texts, words)
    }
    anchors, pairs = find_anchors(texts, words), set()
    column_names = ["row", "start", "end", "wording", "span_start", "span_end"]
    for row, start, end, content_hash, *span in zip(
        *[anchors[name].tolist() for name in column_names], strict=True
    ):
        starts, ends, contents = zip(
            *[reference_windows[row, index] for index in range(start, end)], strict=True
        )
        assert span == [starts[0], ends[-1]]
        pairs.add((contents, content_hash))
    assert len(pairs) == len(dict(pairs)) == len(set(anchors["wording"].tolist()))
