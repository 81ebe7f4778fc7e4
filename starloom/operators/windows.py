"""Window functions that scale to groups of any size, including a global window.

A standard window sorts each group in a single task. Here, rows are first range-partitioned in
window order into slices of roughly equal size, so a large group spans many slices. Each slice is
evaluated independently, then adjusted using partial aggregates of the group's other slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    least,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from starloom.functions.amounts import zero_if_null
from starloom.operators.joins import null_safe_join
from starloom.storage.scratch import materialize

SLICE_COLUMN = "_slice"

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class WindowFunction:
    """A window function evaluated in three steps.

    `summary` computes a slice's partial aggregate, given the sort key. `carry` derives the other
    slices' contribution from those aggregates. `finish` merges it with the slice-local result.
    """

    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    finish: Callable[[Column, WindowSpec], Column]


def running_sum(value: Column) -> WindowFunction:
    """Return the cumulative sum of a non-null column, including the current row."""
    return WindowFunction(
        summary=lambda _: F.sum(value),
        carry=lambda sums, slice_window: F.sum(sums).over(
            slice_window.rowsBetween(*_PRECEDING_FRAME)
        ),
        finish=lambda carry, row_window: (
            F.sum(value).over(row_window.rowsBetween(*_CUMULATIVE_FRAME))
            + zero_if_null(carry)
        ),
    )


def row_number() -> WindowFunction:
    """Return the 1-based row number within the group."""
    return running_sum(lit(1))


def group_sum(value: Column) -> WindowFunction:
    """Return the sum of a non-null column over the whole group."""
    return WindowFunction(
        summary=lambda _: F.sum(value),
        carry=lambda sums, slice_window: F.sum(sums).over(
            slice_window.rowsBetween(*_UNBOUNDED_FRAME)
        )
        - sums,
        finish=lambda carry, row_window: F.sum(value).over(
            row_window.rowsBetween(*_UNBOUNDED_FRAME)
        )
        + zero_if_null(carry),
    )


def running_min(value: Column) -> WindowFunction:
    """Return the minimum non-null value up to and including the current row."""
    return WindowFunction(
        summary=lambda _: F.min(value),
        carry=lambda minima, slice_window: F.min(minima).over(
            slice_window.rowsBetween(*_PRECEDING_FRAME)
        ),
        finish=lambda carry, row_window: least(
            F.min(value).over(row_window.rowsBetween(*_CUMULATIVE_FRAME)), carry
        ),
    )


def lag(value: Column) -> WindowFunction:
    """Return the previous row's value of a non-null column, or null for the group's first row."""
    return WindowFunction(
        summary=lambda sort_key: max_by(value, sort_key),
        carry=lambda last_values, slice_window: F.lag(last_values).over(slice_window),
        finish=lambda carry, row_window: coalesce(F.lag(value).over(row_window), carry),
    )


def lead(value: Column) -> WindowFunction:
    """Return the next row's value of a non-null column, or null for the group's last row."""
    return WindowFunction(
        summary=lambda sort_key: min_by(value, sort_key),
        carry=lambda first_values, slice_window: F.lead(first_values).over(
            slice_window
        ),
        finish=lambda carry, row_window: coalesce(
            F.lead(value).over(row_window), carry
        ),
    )


@dataclass(frozen=True)
class SlicedWindow:
    """A window partitioned by `groups` (empty for a global window) and sorted ascending by `order`.

    The `order` columns must have no ties within a group.
    """

    groups: Sequence[str]
    order: Sequence[str]

    def slice(self, df: DataFrame) -> DataFrame:
        """Add the slice ID and materialize it, because range boundaries are randomly sampled."""
        partitioned_df = df.repartitionByRange(*self.groups, *self.order)
        return materialize(
            partitioned_df.withColumn(SLICE_COLUMN, spark_partition_id())
        )

    def apply(self, sliced_df: DataFrame, **functions: WindowFunction) -> DataFrame:
        """Add one column per function to the output of `slice`, which may have been filtered."""
        sort_key = struct(*self.order)
        slice_window = Window.partitionBy(*self.groups).orderBy(SLICE_COLUMN)
        carry_df = (
            sliced_df.groupBy(*self.groups, SLICE_COLUMN)
            .agg(
                *[
                    function.summary(sort_key).alias(name)
                    for name, function in functions.items()
                ]
            )
            .select(
                *self.groups,
                SLICE_COLUMN,
                count("*")
                .over(slice_window.rowsBetween(*_UNBOUNDED_FRAME))
                .alias("_slice_count"),
                struct(
                    *[
                        f.carry(col(name), slice_window).alias(name)
                        for name, f in functions.items()
                    ]
                ).alias("_carry"),
            )
            .filter(col("_slice_count") > 1)
        )
        # Only a slice's first and last groups can span multiple slices, so the broadcast has
        # at most two rows per shuffle partition.
        joined_df = null_safe_join(
            sliced_df, broadcast(carry_df), [*self.groups, SLICE_COLUMN]
        )
        row_window = Window.partitionBy(*self.groups, SLICE_COLUMN).orderBy(*self.order)
        results = {
            name: f.finish(col("_carry")[name], row_window)
            for name, f in functions.items()
        }
        return joined_df.withColumns(results).drop("_slice_count", "_carry")

    def over(self, df: DataFrame, **functions: WindowFunction) -> DataFrame:
        """Slice the DataFrame and add one column per function."""
        return self.apply(self.slice(df), **functions).drop(SLICE_COLUMN)
