"""Exact quantiles. Unlike `percentile`, these never collect a group's values in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from starloom.operators.windows import SlicedWindow, group_sum, running_sum


def rank_histogram(
    histogram_df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add cumulative and total counts per group to a histogram of (groups, value, `count`) rows.

    Group the result by `group_cols` to aggregate it with `quantile` or `median`.
    """
    count = col("count")
    window = SlicedWindow(group_cols, [value_col])
    return window.over(
        histogram_df, _last_rank=running_sum(count), _size=group_sum(count)
    )


def quantile(value_col: str, numerator: int, denominator: int) -> Column:
    """Aggregate n values to the one at ascending rank ceil(n * numerator / denominator)."""
    reaches_rank = col("_last_rank") * denominator >= col("_size") * numerator
    return F.min(when(reaches_rank, col(value_col)))


def median(value_col: str) -> Column:
    """Aggregate to the median, averaging the two middle values when the count is even."""
    upper_median = F.min(when(col("_last_rank") * 2 > col("_size"), col(value_col)))
    return ((quantile(value_col, 1, 2) + upper_median) / 2).cast("double")
