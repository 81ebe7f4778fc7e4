"""Split an integer key into ranges with roughly equal row counts, regardless of key skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, get, lit, percentile_approx, when

from starloom.operators.projection import array_literal
from starloom.operators.sizes import estimate_size_in_bytes

MIN_KEY = -(2**63)
_KEY_BYTES = 8

# Each boundary is accurate to within 1/20 of a range.
_QUANTILES_PER_BOUNDARY = 20
# Spark's size estimate can be far too high or low, so clamp the quantile count derived from it.
_MIN_STEPS, _MAX_STEPS = 200, 50_000


def even_cuts(
    rows: DataFrame, key: str, count: int | Callable[[int], int]
) -> list[int]:
    """Return up to `count` ascending boundaries that split the rows into similarly sized ranges.

    `count` may be a function of the row count, which is then computed in the same pass.
    """
    if callable(count):
        return _compute_boundaries_by_row_count(rows, key, count)
    if count < 1:
        return []
    fractions = array_literal(
        [i / (count + 1) for i in range(1, count + 1)], "array<double>"
    )
    boundaries = rows.agg(
        percentile_approx(key, fractions, _QUANTILES_PER_BOUNDARY * count)
    ).first()[0]
    return sorted(set(boundaries or []))


def range_start(key: str, starts: Sequence[int]) -> Column:
    """Binary search the ascending `starts` for the largest value less than or equal to the key.

    Evaluates to `MIN_KEY` if there is no such value or the key is null.
    """
    if not starts:
        return lit(MIN_KEY)
    bounds = array_literal([MIN_KEY, *starts], "array<long>")

    def advance_index(index: Column, stride: Column) -> Column:
        return when(get(bounds, index + stride) <= col(key), index + stride).otherwise(
            index
        )

    strides = lit([1 << level for level in reversed(range(len(starts).bit_length()))])
    return get(bounds, aggregate(strides, lit(0), advance_index))


def _compute_boundaries_by_row_count(
    rows: DataFrame, key: str, boundary_count_fn: Callable[[int], int]
) -> list[int]:
    """Oversample quantiles based on the size estimate, then pick boundaries by actual row count."""
    estimated_count = boundary_count_fn(
        estimate_size_in_bytes(rows.select(key)) // _KEY_BYTES
    )
    steps = min(max(_QUANTILES_PER_BOUNDARY * estimated_count, _MIN_STEPS), _MAX_STEPS)
    fractions = array_literal([i / steps for i in range(steps + 1)], "array<double>")
    num_rows, quantiles = rows.agg(
        F.count("*"), percentile_approx(key, fractions, steps)
    ).first()
    num_ranges = boundary_count_fn(num_rows) + 1 if quantiles else 1
    return sorted(
        {quantiles[round(i * steps / num_ranges)] for i in range(1, num_ranges)}
    )
