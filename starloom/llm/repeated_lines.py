"""Deduplication of lines or paragraphs, and of passages within them.

Texts are split into units, which are normalised and hashed to 128 bits. The first occurrence of
each digest is kept and later ones are removed. Line-level matching would miss a passage pasted into
the middle of a line, so each sentence is also a unit, and sufficiently long runs of duplicate
sentences are removed. Long passages may not align with sentence or line boundaries, so duplicate
sliding windows of words are removed as well.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_distinct,
    inline,
    lit,
    make_valid_utf8,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from starloom.llm.expressions import columns_except, let, merged_spans, replace_spans
from starloom.llm.facts import broadcast_if_small
from starloom.llm.word_windows import (
    find_anchors,
    normalised,
    enumerate_list_items,
    windows,
)
from starloom.llm.workers import ship_library, iter_text_slices
from starloom.storage.scratch import materialize, materialize_with_cleanup

LINE_SEPARATOR = r"\n"
PARAGRAPH_SEPARATOR = r"\n(?:[^\S\n]*+\n)+"

# A pattern that starts with a single character class is faster to search than an alternation.
_SENTENCE_END = re.compile(r"[.!?。！？](?:\s+|(?<=[。！？]))")
_DOCUMENT_ORDER_COLUMNS = ["rank", "doc_id", "text_hash"]
_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_HASHED_SCHEMA = "rank double, doc_id long, text_hash long, digest_high long, digest_low long, outranked boolean"
_SPAN_FIELDS = {"start": "int", "end": "int"}
_UNIT_FIELDS = {
    **_SPAN_FIELDS,
    "offset": "int",
    "chars": "int",
    "whole": "boolean",
    "short": "boolean",
}
_ANCHOR_FIELDS = {
    **_SPAN_FIELDS,
    "span_start": "int",
    "span_end": "int",
    "anchor": "long",
    "variant": "boolean",
    "contested": "boolean",
}
_NUMPY_TYPES = {"int": "i4", "long": "i8", "boolean": "?"}

# Underestimates a short line's entropy per character, so chance duplicates are overestimated.
_BITS_PER_CHAR = 1.5


@dataclass(frozen=True)
class DedupConfig:
    """Text splitting options and minimum thresholds for removing duplicates.

    `separator` is the line terminator regex. Duplicate sentences and lines are removed in runs of
    at least `min_passage_chars`, which may span line breaks; None evaluates each line separately.
    Sentences are split every `clause_words` words, counting from the end. A duplicate sequence of
    at least `window_words` whitespace-delimited words is removed in full, regardless of position.

    Lines under `min_line_chars` normalised characters may repeat by chance. They are removed as
    part of a duplicate passage or a duplicate text of at least that length, or when the number of
    documents repeating them is at least `min_excess_documents` above the number expected by chance,
    given the line length and corpus size.
    """

    separator: str = LINE_SEPARATOR
    min_line_chars: int = 20
    min_passage_chars: int | None = 80
    clause_words: int = 20
    window_words: int = 51
    min_excess_documents: int = 10

    def of(self, text: str) -> Iterator[tuple[bytes, int, int, int, int, bool, bool]]:
        """Yield `(digest, start, end, offset, chars, whole, short)` for each unit of the text.

        A `whole` unit is removed whenever it is a duplicate; a `short` line needs more evidence.
        Offsets accumulate unit lengths only, so units on either side of a separator are adjacent.
        """
        start = offset = n_lines = 0
        has_short = False
        folded = text.casefold()
        is_aligned = len(folded) == len(text) and unicodedata.is_normalized(
            "NFKC", text
        )
        separator_spans = [match.span() for match in re.finditer(self.separator, text)]
        for end, next_start in [*separator_spans, (len(text), len(text))]:
            # Space is the only printable whitespace, so a clean line's units only need trimming.
            line = folded[start:end].strip()
            is_clean = is_aligned and "  " not in line and line.isprintable()
            if line := line if is_clean else normalised(text[start:end]):
                is_short = len(line) < self.min_line_chars
                chars = len(line) if is_short else end - start
                digest = xxh3_128_digest(line.encode())
                yield digest, start, next_start, offset, chars, not is_short, is_short
                for low, high in pairwise(
                    [] if is_short else self._cuts(text, start, end, is_clean)
                ):
                    unit = (
                        folded[low:high].strip()
                        if is_clean
                        else normalised(text[low:high])
                    )
                    digest = xxh3_128_digest(unit.encode())
                    yield digest, low, high, offset + low - start, high - low, False, False
                offset = offset + chars
                n_lines = n_lines + 1
                has_short = has_short or is_short
            start = next_start
        # Hash the full text to catch duplicate documents that are too short to form a run.
        if has_short and n_lines > 1 and offset < (self.min_passage_chars or 0):
            if len(normalised_text := normalised(text)) >= self.min_line_chars:
                yield xxh3_128_digest(normalised_text.encode()), 0, len(
                    text
                ), 0, offset, True, False

    def _cuts(self, text: str, start: int, end: int, is_clean: bool) -> list[int]:
        """Return a line's sorted sentence and clause boundaries, or [] if it is not split."""
        if self.min_passage_chars is None:
            return []
        boundaries = [start]
        for high in [*map(re.Match.end, _SENTENCE_END.finditer(text, start, end)), end]:
            if (low := boundaries[-1]) == high:
                continue
            if not is_clean or text.count(" ", low, high) >= self.clause_words:
                reversed_sentence, offsets_from_end = text[low:high][::-1], [0]
                while clause := self._clause.match(
                    reversed_sentence, offsets_from_end[-1]
                ):
                    offsets_from_end.append(clause.end())
                boundaries += [high - offset for offset in offsets_from_end[:0:-1]]
            boundaries.append(high)
        return boundaries if len(boundaries) > 2 else []

    @cached_property
    def _clause(self) -> re.Pattern[str]:
        return re.compile(r"\s*+\S++" * self.clause_words + r"(?=\s++\S)")


def remove_repeated_lines(
    documents: DataFrame, units: DedupConfig = DedupConfig(), rank: Column | None = None
) -> DataFrame:
    """Remove duplicate lines and passages from `text` and record them in `removed_spans`.

    Spans have a `start` and an exclusive `end` in code points of the original text; a removed line
    includes its separator. The first occurrence is kept, ordered by the numeric `rank`, if given,
    then by the integer `doc_id`, both with nulls last, and then by position. Every row is returned,
    even if no text remains, and null and empty texts are unchanged. Rows with the same id and text
    count as one document and get the same result.
    """
    spark = documents.sparkSession
    ship_library(spark)
    rank_col = (lit(0) if rank is None else rank).cast("double")
    text = make_valid_utf8("text").alias("text")
    placed = documents.select(rank_col.alias("rank"), _document_key(), text)
    spans_df = materialize_with_cleanup(
        spark, lambda: _find_spans_to_remove(placed, units)
    )
    # Nest the input columns in a struct to avoid name collisions in the join.
    nested_df = documents.select(struct("*").alias("document"), _document_key())
    removed_spans = coalesce("removed_spans", array())
    document_cols = [
        f"document.{name}" for name in columns_except(documents, "removed_spans")
    ]
    return (
        nested_df.join(
            broadcast_if_small(spans_df, "removed_spans"), "identity", "left"
        )
        .select(*document_cols, removed_spans.alias("removed_spans"))
        .withColumn("text", replace_spans(col("text"), col("removed_spans"), ""))
    )


def _document_key() -> Column:
    """Build a join key from the id and text hash, so texts sharing an id keep separate spans."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return struct(doc_id, xxhash64("text").alias("text_hash")).alias("identity")


def _find_spans_to_remove(placed: DataFrame, units: DedupConfig) -> DataFrame:
    # Release the unit pass's shuffle and scratch files to free disk space for the window pass.
    spans_df = materialize_with_cleanup(
        placed.sparkSession, lambda: _find_repeated_units(placed, units)
    )
    if units.min_passage_chars is not None:
        spans_df = spans_df.unionByName(_repeated_windows(placed, units.window_words))
    return _merge_spans_per_document(spans_df, "removed_spans")


def _find_repeated_units(placed: DataFrame, units: DedupConfig) -> DataFrame:
    """Return the spans of duplicate lines and of sufficiently long runs of duplicate units."""
    duplicates_df = _find_later_occurrences(
        _split_and_hash(placed, partial(_split_into_units, units=units), _UNIT_FIELDS)
    )
    duplicates_df = materialize(
        duplicates_df.select("doc_id", "text_hash", *_DIGEST_COLUMNS, *_UNIT_FIELDS)
    )
    spans = collect_set(when(col("whole"), struct("start", "end")))
    if units.min_passage_chars is not None:
        spans = concat(spans, _collect_long_runs(units.min_passage_chars))
    doc_spans_df = duplicates_df.groupBy("doc_id", "text_hash").agg(
        spans.alias("spans")
    )
    n_documents = placed.select("identity.*").distinct().count()
    frequent_df = _find_frequent_lines(
        duplicates_df.filter("short"), n_documents, units.min_excess_documents
    )
    return doc_spans_df.select("doc_id", "text_hash", inline("spans")).unionByName(
        frequent_df
    )


def _split_into_units(
    texts: Sequence[str], units: DedupConfig
) -> dict[str, np.ndarray]:
    fields = [(name, _NUMPY_TYPES[sql_type]) for name, sql_type in _UNIT_FIELDS.items()]
    dtype = np.dtype([("digest", "V16"), *fields])
    units_per_text = [np.fromiter(units.of(text), dtype) for text in texts]
    all_units = np.frombuffer(
        b"".join(text_units.tobytes() for text_units in units_per_text), dtype
    )
    row_indices = np.repeat(
        np.arange(len(texts)), [len(text_units) for text_units in units_per_text]
    )
    return {"row": row_indices} | {name: all_units[name] for name in dtype.names}


def _find_frequent_lines(
    duplicates_df: DataFrame, n_documents: int, min_excess: int
) -> DataFrame:
    """Return the spans of duplicate lines found in far more documents than expected by chance."""
    expected_count = n_documents * F.pow(2.0, -_BITS_PER_CHAR * F.max("chars"))
    excess = count_distinct(struct("doc_id", "text_hash")) - expected_count
    excess_df = duplicates_df.groupBy(*_DIGEST_COLUMNS).agg(excess.alias("excess"))
    frequent_df = materialize(
        excess_df.filter(col("excess") >= min_excess).select(*_DIGEST_COLUMNS)
    )
    matched_df = duplicates_df.join(broadcast_if_small(frequent_df), _DIGEST_COLUMNS)
    return matched_df.select("doc_id", "text_hash", "start", "end")


def _collect_long_runs(min_chars: int) -> Column:
    """Aggregate adjacent units into runs and return the spans of those at least `min_chars` long."""

    # Boundaries sort by offset, starts before ends, and retain their position in the original text.
    def make_boundary(unit: Column, side: str) -> Column:
        offset = unit["offset"] + unit["chars"] if side == "end" else unit["offset"]
        is_end = lit(side == "end").alias("closes")
        return struct(offset.alias("offset"), is_end, unit[side].alias("at")).alias(
            side
        )

    units = collect_list(struct("start", "end", "offset", "chars"))
    intervals = transform(
        units,
        lambda unit: struct(make_boundary(unit, "start"), make_boundary(unit, "end")),
    )
    runs = F.filter(
        let(intervals, merged_spans),
        lambda run: run["end"]["offset"] - run["start"]["offset"] >= min_chars,
    )
    return transform(
        runs,
        lambda run: struct(*[run[side]["at"].alias(side) for side in ("start", "end")]),
    )


def _repeated_windows(placed: DataFrame, words: int) -> DataFrame:
    """Return the spans covered by duplicate word windows.

    Adjacent windows sharing an anchor are removed together if their combined text occurred earlier.
    They are compared individually only when the same anchor appears in different contexts.
    """
    shared_df = materialize(_find_shared_anchors(placed, words))
    candidate_spans_df = materialize(
        _merge_spans_per_document(shared_df.filter(~col("copied")), "stretches")
    )
    candidates_df = placed.join(
        broadcast_if_small(candidate_spans_df, "stretches"), "identity"
    )
    duplicates_df = _find_later_occurrences(
        _split_and_hash(
            candidates_df, partial(windows, words=words), _SPAN_FIELDS, "stretches"
        )
    )
    copied_df = shared_df.filter("copied").select(
        "doc_id", "text_hash", "span_start", "span_end"
    )
    return duplicates_df.select("doc_id", "text_hash", "start", "end").union(copied_df)


def _find_shared_anchors(placed: DataFrame, words: int) -> DataFrame:
    """Return entries that duplicate an earlier one (`copied`) or whose anchor has several contexts."""
    entries_df = _split_and_hash(
        placed, partial(_extract_anchor_entries, words=words), _ANCHOR_FIELDS
    )
    # Salt all but one context per anchor in each slice, so frequent phrases do not become hot keys.
    entries_df = entries_df.withColumn(
        "contest", _salt_key(col("outranked") | col("variant"))
    )
    # This ordering lets both window specs share a single shuffle and sort.
    anchor_window = (
        Window.partitionBy("anchor", "contest")
        .orderBy(*_DIGEST_COLUMNS, *_occurrence_order())
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    has_variants = F.max("contested").over(anchor_window)
    for digest_col in _DIGEST_COLUMNS:
        has_variants |= F.min(digest_col).over(anchor_window) != F.max(digest_col).over(
            anchor_window
        )
    return (
        entries_df.withColumn("contested", has_variants)
        .withColumn(
            "copied", _is_later_occurrence("anchor", "contest", *_DIGEST_COLUMNS)
        )
        .filter(col("copied") | col("contested"))
        .select(
            "doc_id", "text_hash", "start", "end", "span_start", "span_end", "copied"
        )
    )


def _extract_anchor_entries(texts: Sequence[str], words: int) -> dict[str, np.ndarray]:
    """Return the entries from `find_anchors`, using the context hash (`wording`) as the digest.

    An entry is a `variant` if its context differs from that of its anchor's first entry. If an
    anchor has any variant, all of its entries are marked `contested`.
    """
    entries = find_anchors(texts, words)
    anchor_hash = entries["digest"].view(np.int64)[::2]
    context_hash = entries["wording"]
    _, first_indices, group_ids = np.unique(
        anchor_hash, return_index=True, return_inverse=True
    )
    is_variant = context_hash != context_hash[first_indices[group_ids]]
    has_variants = np.isin(group_ids, group_ids[is_variant])
    return entries | {
        "digest": context_hash,
        "anchor": anchor_hash,
        "variant": is_variant,
        "contested": has_variants,
    }


def _merge_spans_per_document(spans_df: DataFrame, name: str) -> DataFrame:
    merged = merged_spans(collect_list(struct("start", "end")))
    doc_spans_df = spans_df.groupBy("doc_id", "text_hash").agg(merged.alias(name))
    return doc_spans_df.select(struct("doc_id", "text_hash").alias("identity"), name)


def _find_later_occurrences(hashed_df: DataFrame) -> DataFrame:
    return hashed_df.withColumn(
        "later", _is_later_occurrence(*_DIGEST_COLUMNS, "contest")
    ).filter("later")


def _is_later_occurrence(*partition_cols: str) -> Column:
    window_spec = Window.partitionBy(*partition_cols).orderBy(*_occurrence_order())
    return col("outranked") | (F.rank().over(window_spec) > 1)


def _occurrence_order() -> list[Column]:
    return [*map(asc_nulls_last, _DOCUMENT_ORDER_COLUMNS), asc("start")]


def _salt_key(should_salt: Column) -> Column:
    return when(should_salt, xxhash64(*_DOCUMENT_ORDER_COLUMNS, "start"))


def _split_and_hash(
    placed: DataFrame,
    split_fn: Callable[..., dict],
    fields: dict[str, str],
    *extra_cols: str,
) -> DataFrame:
    """Apply `split_fn` to the text and `extra_cols`, returning a row per unit with its `fields`."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for (texts,) in iter_text_slices(batch["text"]):
                rows = batch.slice(start, len(texts))
                units = split_fn(
                    texts.to_pylist(), *[rows[name] for name in extra_cols]
                )
                yield _build_hashed_batch(
                    rows.select(_DOCUMENT_ORDER_COLUMNS), units, fields
                )
                start += len(texts)

    schema = ", ".join(
        [_HASHED_SCHEMA, *(f"{name} {sql_type}" for name, sql_type in fields.items())]
    )
    input_df = placed.select("rank", "identity.*", "text", *extra_cols)
    # Only the first occurrence in each slice is compared across slices. Known duplicates
    # (`outranked`) are salted for the shuffle, so frequent lines do not become hot keys.
    salt = _salt_key(col("outranked"))
    return input_df.mapInArrow(hash_batches, schema).withColumn("contest", salt)


def _build_hashed_batch(
    places: pa.RecordBatch, units: dict[str, np.ndarray], fields: dict[str, str]
) -> pa.RecordBatch:
    """Build a batch of a slice's units, marking duplicates of earlier units as `outranked`."""
    indexed_docs = pa.table(places).append_column(
        "row", pa.array(np.arange(places.num_rows))
    )
    distinct_docs = indexed_docs.group_by(
        _DOCUMENT_ORDER_COLUMNS, use_threads=False
    ).aggregate([("row", "min")])
    row_indices = distinct_docs.sort_by(
        [(name, "ascending") for name in _DOCUMENT_ORDER_COLUMNS]
    )["row_min"].to_numpy()

    offsets = np.searchsorted(units["row"], np.arange(places.num_rows + 1))
    doc_indices, unit_indices = enumerate_list_items(np.diff(offsets)[row_indices])
    unit_order = offsets[row_indices][doc_indices] + unit_indices
    high, low = units["digest"].take(unit_order).view(np.int64).reshape(-1, 2).T
    digest_order = _argsort_repeated_digests(high, low)
    equals_previous = (np.diff(high[digest_order]) == 0) & (
        np.diff(low[digest_order]) == 0
    )
    is_duplicate = np.zeros(len(unit_order), bool)
    is_duplicate[digest_order[1:]] = equals_previous

    doc_keys = pc.take(places, row_indices[doc_indices])
    columns = {name: doc_keys[name] for name in _DOCUMENT_ORDER_COLUMNS} | {
        "digest_high": high,
        "digest_low": low,
    }
    columns |= {"outranked": is_duplicate}
    columns |= {
        name: units[name][unit_order].astype(_NUMPY_TYPES[fields[name]])
        for name in fields
    }
    return pa.record_batch(columns)


def _argsort_repeated_digests(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Argsort the digests whose high 64 bits are not unique. Only these need the slow stable sort."""
    order = np.argsort(high)
    ties = np.flatnonzero(np.diff(high[order]) == 0)
    is_shared = np.zeros(len(high), bool)
    is_shared[order[ties]] = is_shared[order[ties + 1]] = True
    shared_indices = np.flatnonzero(is_shared)
    return shared_indices[np.lexsort([low[shared_indices], high[shared_indices]])]
