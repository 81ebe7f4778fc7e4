"""Document fingerprinting with closed syncmers, using native expressions and no shuffle.

A k-mer (here, k consecutive words) is a closed syncmer if its inner substring (s-mer) with the
minimum hash is the first or last one (Edgar, "Syncmers are more sensitive than minimizers",
2021). Selection depends only on the k-mer, so a copied passage gets the same anchors in any
context, and every passage of `2 * kmer - inner - 1` words has at least one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    coalesce,
    floor,
    get,
    least,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from starloom.llm.expressions import let, text_or_empty, with_struct_fields

KMER_SIZE = 6
SMER_SIZE = 2

# Thai, Lao, kana and Han are written without spaces, so each character is treated as a word.
_UNSPACED_SCRIPT_RANGES = r"\u0E00-\u0EFF\u3040-\u30FF\u3400-\u9FFF"
_WORD_PATTERN = (
    rf"[^\x20\x09-\x0D{_UNSPACED_SCRIPT_RANGES}]+|[{_UNSPACED_SCRIPT_RANGES}]"
)


def fingerprint(
    documents: DataFrame,
    text: str = "text",
    kmer: int = KMER_SIZE,
    inner: int = SMER_SIZE,
) -> DataFrame:
    """Add an `anchors` column and a `fingerprint` column of their sorted, distinct hashes.

    An anchor has a `hash` and the word offsets `start` and `end` (exclusive). About two in
    `kmer - inner + 1` k-mers are anchors. A text too short to contain a syncmer becomes a single
    anchor; a null text or one without words has none. A first or last s-mer that ties for the
    minimum hash qualifies. Rows are processed independently, with no truncation or deduplication.
    """
    if not 0 < inner < kmer:
        raise ValueError(
            "The inner substring must be shorter than the k-mer, and not empty"
        )

    def build_result(anchors: Column) -> Column:
        hashes = sort_array(array_distinct(anchors["hash"]))
        return struct(anchors.alias("anchors"), hashes.alias("fingerprint"))

    words = regexp_extract_all(text_or_empty(text), lit(_WORD_PATTERN), 0)
    anchors = let(words, lambda bound_words: _select_anchors(bound_words, kmer, inner))
    return with_struct_fields(documents, let(anchors, build_result))


def jaccard_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity of two fingerprints, or 1 if both are empty."""
    total_size = size(left) + size(right)
    return let(
        size(array_intersect(left, right)),
        lambda overlap: when(total_size == 0, 1.0).otherwise(
            overlap / (total_size - overlap)
        ),
    )


def find_shared_passages(left: Column | str, right: Column | str) -> Column:
    """Find passages shared by two `anchors` arrays, as structs of `start`, `end` and `right_start`.

    A passage is a run of left anchors that all occur in the right text at the same relative offset.
    An anchor that repeats in the right text is matched to its first occurrence.
    """

    def is_contiguous(earlier: Column, later: Column) -> Column:
        adjacent = (earlier["shift"] == later["shift"]) & (
            later["start"] <= earlier["end"]
        )
        return coalesce(adjacent, lit(False))

    def merge_matches(matches: Column) -> Column:
        run_starts = F.filter(
            matches, lambda match, i: ~is_contiguous(get(matches, i - 1), match)
        )
        run_ends = F.filter(
            matches, lambda match, i: ~is_contiguous(match, get(matches, i + 1))
        )
        passages = zip_with(
            run_starts,
            run_ends,
            lambda first, last: struct(
                first["start"].alias("start"),
                last["end"].alias("end"),
                (first["start"] + first["shift"]).alias("right_start"),
            ),
        )
        return sort_array(passages)

    def match_anchors(right_index: Column) -> Column:
        matches = transform(
            left,
            lambda anchor: struct(
                (
                    _find_first_start(right_index, anchor["hash"]) - anchor["start"]
                ).alias("shift"),
                anchor["start"].alias("start"),
                anchor["end"].alias("end"),
            ),
        )
        return sort_array(F.filter(matches, lambda match: match["shift"].isNotNull()))

    return let(let(sort_array(right), match_anchors), merge_matches)


def _select_anchors(words: Column, kmer: int, inner: int) -> Column:
    n_words = size(words)

    def hash_ngram(start: Column, length: int) -> Column:
        return xxhash64(
            words[start], *[words[start + offset] for offset in range(1, length)]
        )

    def build_anchor(hash_value: Column, start: Column, end: Column) -> Column:
        return struct(hash_value.alias("hash"), start.alias("start"), end.alias("end"))

    def find_syncmers(hashes: Column) -> Column:
        def is_closed_syncmer(start: Column) -> Column:
            window = [hashes[start + offset] for offset in range(kmer - inner + 1)]
            return least(window[0], window[-1]) == least(*window)

        starts = F.filter(sequence(lit(0), n_words - kmer), is_closed_syncmer)
        return transform(
            starts, lambda i: build_anchor(hash_ngram(i, kmer), i, i + kmer)
        )

    smer_hashes = transform(
        sequence(lit(0), n_words - inner), lambda i: hash_ngram(i, inner)
    )
    fallback = array(build_anchor(xxhash64(words), lit(0), n_words))
    return let(
        when(n_words >= kmer, let(smer_hashes, find_syncmers)).otherwise(array()),
        lambda anchors: when((size(anchors) == 0) & (n_words > 0), fallback).otherwise(
            anchors
        ),
    )


def _find_first_start(anchors: Column, target_hash: Column) -> Column:
    """Binary search anchors sorted by (hash, start) for a hash's first `start`; null if absent."""

    def search_step(low: Column, level: Column) -> Column:
        probe = low + F.pow(2, level).cast("int")
        return when(get(anchors, probe - 1)["hash"] < target_hash, probe).otherwise(low)

    levels = sequence(floor(log2(size(anchors) + 1)), lit(0), lit(-1))
    candidate = get(anchors, aggregate(levels, lit(0), search_step))
    return let(
        candidate, lambda anchor: when(anchor["hash"] == target_hash, anchor["start"])
    )
