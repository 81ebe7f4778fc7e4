"""Native Spark expression helpers for operators that process arrays within a row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    concat,
    decode,
    encode,
    floor,
    get,
    inline,
    length,
    lit,
    log2,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    zip_with,
)

from starloom.operators.projection import quoted

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column | str) -> Column:
    """Coalesce null text to an empty string."""
    return coalesce(text, lit(""))


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return regexp_count(text_or_empty(text), lit(WORD_PATTERN)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark recomputes each use inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names.

    Using a generator keeps Spark from duplicating the expression in later filters and projections.
    """
    fields = inline(array(struct_col))
    return df.select(*columns_except(df, *df.select(fields).columns), fields)


def columns_except(df: DataFrame, *names: str) -> list[str]:
    """Return the quoted column names not in `names`. Matching is case-insensitive, as in Spark."""
    excluded = {name.lower() for name in names}
    return [quoted(name) for name in df.columns if name.lower() not in excluded]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array. `combine` must be associative.

    Stride doubling takes O(n log n) steps; appending to an accumulator would copy O(n^2) elements.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        def combine_at_stride(value: Column, i: Column) -> Column:
            return when(i < stride, value).otherwise(combine(acc[i - stride], value))

        return transform(acc, combine_at_stride)

    def scan(initial: Column) -> Column:
        levels = sequence(lit(0), floor(log2(size(initial) + 1)))
        strides = transform(levels, lambda level: F.pow(2, level).cast("int"))
        return aggregate(strides, initial, scan_step)

    return let(values, scan)


def find_matches(
    text: Column, pattern: Column, length_fn: Callable[[Column], Column] = length
) -> Column:
    """Return leftmost non-overlapping matches as structs of `text`, `start` and exclusive `end`.

    Offsets are in the units of `length_fn`, which defaults to code points. The pattern must not
    match the empty string.
    """

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        deltas = zip_with(
            gaps, matches, lambda gap, match: length_fn(gap) + length_fn(match)
        )
        spans = zip_with(
            matches,
            prefix_scan(deltas, lambda acc, x: acc + x),
            lambda match, end: struct(
                match.alias("text"),
                (end - length_fn(match)).alias("start"),
                end.alias("end"),
            ),
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, pattern, 0), add_offsets)


def merged_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans into sorted structs of `start` and `end`."""

    def merge_intervals(starts: Column, ends: Column) -> Column:
        def starts_new_span(i: Column) -> Column:
            return coalesce(get(starts, i) > get(ends, i - 1), lit(True))

        return zip_with(
            F.filter(starts, lambda _, i: starts_new_span(i)),
            F.filter(ends, lambda _, i: starts_new_span(i + 1)),
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    # Starts and ends can be sorted independently: coverage does not depend on how they are paired.
    return let(
        sort_array(spans["start"]),
        lambda starts: let(
            sort_array(spans["end"]), lambda ends: merge_intervals(starts, ends)
        ),
    )


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each span in `text` with `replacement`. Spans must be disjoint and ascending."""

    def rebuild_text(utf32: Column, ranges: Column) -> Column:
        def decode_segment(i: Column) -> Column:
            start = coalesce(get(ranges, i - 1)["end"] * 4, lit(0))
            end = coalesce(get(ranges, i)["start"] * 4, length(utf32))
            # The decoder strips one leading byte order mark, so prepend one to keep the text's own.
            chunk = concat(
                unhex(lit("0000FEFF")), substring(utf32, start + 1, end - start)
            )
            return decode(chunk, "UTF-32")

        return array_join(
            transform(sequence(lit(0), size(ranges)), decode_segment), replacement
        )

    def apply_replacements(ranges: Column) -> Column:
        # UTF-32 is fixed-width, so a code point can be indexed without scanning from the start.
        edited = let(encode(text, "UTF-32"), lambda utf32: rebuild_text(utf32, ranges))
        return when(size(ranges) > 0, edited).otherwise(text)

    return let(spans, apply_replacements)


def join_distinct_labels(labels: Column) -> Column:
    """Deduplicate and sort an array of strings, then join them with commas."""
    return array_join(sort_array(array_distinct(labels)), ",")
