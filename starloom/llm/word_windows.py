"""Fixed-size word windows, and anchors for finding candidate duplicate windows (winnowing).

A window's anchor is the minimum hash of the shorter word n-grams it contains. It depends only on
the window's contents, so identical windows have the same anchor regardless of position. Adjacent
windows usually share an anchor, so there are far fewer anchors than windows.

Texts are processed in batches. Results are columns in input order, with `row` as the text index.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from starloom.llm.words import RaggedArray, mix64
from starloom.llm.workers import lengths_to_offsets

# U+3000 is the highest whitespace code point; the extra entry covers all code points above it.
_IS_SPACE = np.array([chr(code).isspace() for code in range(ord("\u3000") + 2)])
_IS_SPACE_BYTE = _IS_SPACE[:128].tobytes() + bytes(128)
# Non-ASCII whitespace that NFKC normalisation leaves unchanged.
_WIDE_SPACES = "\x85\u1680\u2028\u2029"


def normalised(unit: str) -> str:
    """Apply NFKC normalisation and case folding, then trim and collapse whitespace."""
    return " ".join(unicodedata.normalize("NFKC", unit).casefold().split())


def enumerate_list_items(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given list sizes, return each item's list index and its position within that list."""
    offsets = lengths_to_offsets(sizes)
    list_indices = np.repeat(np.arange(len(sizes)), sizes)
    return list_indices, np.arange(offsets[-1]) - offsets[list_indices]


def find_anchors(texts: Sequence[str], words: int) -> dict[str, np.ndarray]:
    """Return each anchor's `digest` and its range of window indices, [`start`, `end`).

    Every window belongs to exactly one entry, and identical windows never share an entry.
    `wording` is a digest of all the words in an entry's windows, which together cover the code
    points from `span_start` to `span_end`.
    """
    hashes = _compute_word_hashes(texts)
    ngram_size = max(1, words // 3)
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), hashes.values.cumsum()])
    ngram_hashes = prefix_sums[ngram_size:] - prefix_sums[:-ngram_size]
    rows, window_indices = enumerate_list_items(np.maximum(hashes.sizes - words + 1, 0))
    window_starts = hashes.offsets[rows] + window_indices
    anchors = _sliding_minimum(ngram_hashes, words - ngram_size + 1)[window_starts]
    # An entry also ends when its n-gram leaves the window, even if the next anchor is equal.
    is_start = window_indices == 0
    is_start[1:] |= (anchors[1:] != anchors[:-1]) | (
        ngram_hashes[window_starts[:-1]] == anchors[:-1]
    )
    entries = np.flatnonzero(is_start)
    sizes = np.diff(entries, append=len(is_start))
    low = window_starts[entries]
    high = window_starts[entries] + sizes + words - 1
    span_start, span_end = _locate_word_ranges(texts, rows[entries], low, high)
    return {
        "row": rows[entries],
        "digest": np.repeat(anchors[entries], 2).view("V16"),
        "start": window_indices[entries],
        "end": window_indices[entries] + sizes,
        "wording": _hash_word_ranges(hashes, low, high),
        "span_start": span_start,
        "span_end": span_end,
    }


def windows(
    texts: Sequence[str], stretches: pa.ListArray, words: int
) -> dict[str, np.ndarray]:
    """Return the `digest`, `start` and `end` of each window in the index ranges `stretches`.

    Offsets are in code points. A window includes trailing whitespace up to the next line break.
    """
    hashes = _compute_word_hashes(texts)
    low, high = (
        stretches.flatten().field(bound).to_numpy() for bound in ("start", "end")
    )
    range_indices, positions = enumerate_list_items(high - low)
    rows = enumerate_list_items(stretches.value_lengths().to_numpy())[0][range_indices]
    window_starts = hashes.offsets[rows] + low[range_indices] + positions
    start, end = _locate_word_ranges(texts, rows, window_starts, window_starts + words)
    digests = _hash_word_ranges(hashes, window_starts, window_starts + words)
    return {"row": rows, "digest": digests, "start": start, "end": end}


def _hash_word_ranges(
    hashes: RaggedArray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return a 128-bit digest of each word range [`low`, `high`)."""
    data = hashes.values.tobytes()
    bounds = zip((8 * low).tolist(), (8 * high).tolist(), strict=True)
    return np.frombuffer(
        b"".join([xxh3_128_digest(data[start:end]) for start, end in bounds]), "V16"
    )


def _locate_word_ranges(
    texts: Sequence[str], rows: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each word range [`low`, `high`) within its text."""
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), "<u4")
    starts = np.append(
        _find_word_boundaries(_IS_SPACE.take(codes, mode="clip"))[0], len(codes)
    )
    line_breaks = np.flatnonzero((codes == ord("\n")) | (codes == ord("\r")))
    line_ends = line_breaks[np.searchsorted(line_breaks, starts[high - 1])]
    text_offsets = lengths_to_offsets([len(text) + 1 for text in texts])[rows]
    return (
        starts[low] - text_offsets,
        np.minimum(starts[high], line_ends) - text_offsets,
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while step := min(covered, width - covered):
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _find_word_boundaries(is_space: np.ndarray) -> np.ndarray:
    """Return the start and end offsets of each word. The text must end in whitespace."""
    return np.flatnonzero(np.diff(is_space, prepend=True)).reshape(-1, 2).T


def _compute_word_hashes(texts: Sequence[str]) -> RaggedArray:
    """Hash each word by summing its 8-byte blocks, each mixed with its position."""
    encoded = [_normalise_text(text).encode() for text in texts]
    data = b" ".join([*encoded, b" " * 8])
    starts, ends = _find_word_boundaries(
        np.frombuffer(data.translate(_IS_SPACE_BYTE), bool)
    )
    n_blocks = (ends - starts + 7) // 8
    word_indices, block_indices = enumerate_list_items(n_blocks)
    block_starts = starts[word_indices] + 8 * block_indices
    bytes_left = (ends[word_indices] - block_starts).view(np.uint64)
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=1)[block_starts]
    # Shift out any bytes that the last block read past the end of its word.
    blocks <<= 64 - 8 * np.minimum(bytes_left, 8)
    prefix_sums = mix64(mix64(blocks) + bytes_left).cumsum()[
        lengths_to_offsets(n_blocks)[1:] - 1
    ]
    offsets = np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in encoded])
    )
    return RaggedArray(np.diff(prefix_sums, prepend=np.uint64(0)), offsets)


def _normalise_text(text: str) -> str:
    """Normalise each word, preserving the word count and using only ASCII whitespace separators."""
    if unicodedata.is_normalized("NFKC", text) and not any(
        char in text for char in _WIDE_SPACES
    ):
        return text.casefold()
    normalised_text = normalised(text)
    words = text.split()
    if normalised_text.count(" ") < len(words):
        return normalised_text
    # The NFKC form of a few characters contains a space, which must not split the word.
    return " ".join(
        normalised(word).replace(" ", "\N{NO-BREAK SPACE}") for word in words
    )
