"""Grid-based single-linkage clustering of 2D points, without enumerating point pairs.

The plane is divided into square cells as wide as the distance threshold. All points in a cell are
connected, so cells replace points as graph nodes and only adjacent cells need comparing. Each
comparison is a single sorted sweep, so a cell can hold any fraction of the points.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    inline,
    lit,
    pmod,
    struct,
    when,
)

from starloom.operators.components import assign_component_groups
from starloom.operators.joins import skew_aware_join
from starloom.operators.windows import SlicedWindow, running_min
from starloom.storage.scratch import materialize

# Four of a cell's eight neighbours; the other four are covered by symmetry.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def cluster_by_proximity(
    points: DataFrame, group_keys: Sequence[str], max_distance: int
) -> DataFrame:
    """Cluster `points`, which need non-null `id`, integer `x` and `y`, and `group_keys` columns.

    Two points are connected if they match on `group_keys` and differ by at most `max_distance` in
    both x and y. Returns `id`, `cluster_id` (the minimum ID) and `cluster_size` for clusters of two
    or more points.
    """
    cell_keys = [*group_keys, "cell_x", "cell_y"]
    offset_x = pmod("x", max_distance)
    offset_y = pmod("y", max_distance)
    binned = points.select(
        "id",
        *group_keys,
        (col("x") - offset_x).alias("cell_x"),
        (col("y") - offset_y).alias("cell_y"),
        offset_x.alias("offset_x"),
        offset_y.alias("offset_y"),
    )
    cells = materialize(
        binned.groupBy(*cell_keys).agg(
            F.min("id").alias("node"), count("*").alias("weight")
        )
    )
    adjacent = materialize(_find_adjacent_cells(cells, group_keys, max_distance))
    edges = _find_connected_cells(skew_aware_join(binned, adjacent, cell_keys, "inner"))
    clustered = assign_component_groups(cells, edges).filter(col("group_weight") > 1)
    return skew_aware_join(binned, materialize(clustered), cell_keys, "inner").select(
        "id",
        col("group_id").alias("cluster_id"),
        col("group_weight").alias("cluster_size"),
    )


def _find_adjacent_cells(
    cells: DataFrame, group_keys: Sequence[str], cell_size: int
) -> DataFrame:
    """Return adjacent cell pairs (`a`, `b`), with b in direction (dx, dy), as one row per side."""
    directions = [
        struct(lit(dx).alias("dx"), lit(dy).alias("dy"))
        for dx, dy in _NEIGHBOUR_OFFSETS
    ]
    cell_keys = [*group_keys, "cell_x", "cell_y"]

    def shift_cells(df: DataFrame, distance: Column | int) -> DataFrame:
        return df.withColumns(
            {
                "cell_x": col("cell_x") + col("dx") * distance,
                "cell_y": col("cell_y") + col("dy") * distance,
            }
        )

    candidates = cells.select(
        *cell_keys, col("node").alias("a"), inline(array(*directions))
    )
    adjacent = shift_cells(candidates, cell_size).join(
        cells.select(*cell_keys, col("node").alias("b")), cell_keys
    )
    sides = adjacent.withColumn("in_b", explode(lit([True, False])))
    return shift_cells(sides, when(col("in_b"), 0).otherwise(-cell_size))


def _find_connected_cells(pair_points: DataFrame) -> DataFrame:
    """Return cell pairs (a, b) where a point in a is within the distance threshold of one in b.

    With offsets measured toward b, this holds if both offsets of a point in b are at most those
    of a point in a. Sweep along the x offset and track the running minimum y offset in b.
    """
    in_b = col("in_b")
    signed_y = col("dy") * col("offset_y")
    events = pair_points.groupBy(
        "a", "b", (col("dx") * col("offset_x")).alias("stop")
    ).agg(
        F.min(when(in_b, signed_y)).alias("lowest_in_b"),
        F.max(when(~in_b, signed_y)).alias("highest_in_a"),
    )
    sweep = SlicedWindow(["a", "b"], ["stop"]).over(
        events, reach=running_min(col("lowest_in_b"))
    )
    return sweep.filter(col("reach") <= col("highest_in_a")).select("a", "b")
