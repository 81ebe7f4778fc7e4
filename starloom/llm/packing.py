"""Pack pieces into training sequences with hierarchical best-fit bin packing.

Pieces are hash-partitioned into groups of bounded size, and each group is packed with best-fit
decreasing (Ding et al., "Fewer truncations improve language modeling", 2024). Nearly full bins are
final. Underfilled bins become the items of the next level, which has fewer groups. The recursion
stops when all items fit in one group or a level merges nothing.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    sort_array,
    struct,
    when,
    xxhash64,
)

from starloom.llm.expressions import columns_except
from starloom.llm.workers import ship_library
from starloom.storage.scratch import materialize, materialize_with_cleanup


@dataclass(frozen=True)
class Packer:
    """Distributed bin packer for sequences of up to `capacity` tokens.

    A bin is final once its fill ratio reaches `nearly_full`. Each task packs about `group_items`
    items.
    """

    capacity: int
    nearly_full: float = 0.99
    group_items: int = 20_000

    def pack(self, pieces: DataFrame) -> DataFrame:
        """Pack rows by `length`, adding a `sequence_id` and the `offset` within that sequence.

        Pieces in a sequence are contiguous from offset 0. Every row is a separate piece, including
        duplicates, and the order of equal-length pieces is unspecified. A null or negative length
        is treated as 0, and a length above the capacity raises an error.
        """
        spark = pieces.sparkSession
        ship_library(spark)
        size = greatest(col("length").cast("long"), lit(0))
        too_long_error = raise_error(
            lit(f"A piece is longer than {self.capacity} tokens")
        )
        # Materialize the generated ids so that they stay stable across task retries.
        items = materialize(
            pieces.select(
                struct(*columns_except(pieces, "sequence_id", "offset")).alias("piece"),
                monotonically_increasing_id().alias("item"),
                when(size > self.capacity, too_long_error)
                .otherwise(size)
                .alias("size"),
            )
        )
        is_full_length = col("size") == self.capacity
        short_items = items.filter(~is_full_length)
        assignments = materialize_with_cleanup(
            spark, lambda: self._place(short_items.select("item", "size"), 0)
        )
        full_items = items.filter(is_full_length).withColumns(
            {"bin": col("item"), "offset": lit(0)}
        )
        packed = short_items.join(assignments, "item").unionByName(full_items)
        return packed.select("piece.*", col("bin").alias("sequence_id"), "offset")

    def _place(self, items: DataFrame, level: int) -> DataFrame:
        """Recursively pack this level's items and return their final (`item`, `bin`, `offset`)."""
        num_items = items.count()
        num_groups = max(1, math.ceil(num_items / self.group_items))
        group_id = pmod(xxhash64("item", lit(level)), lit(num_groups))
        packed = materialize(
            items.withColumn("group", group_id)
            .groupBy("group")
            .applyInArrow(
                lambda group: pack_best_fit(group, self.capacity),
                "item long, bin long, offset long, fill long",
            )
        )
        bins = packed.filter(col("item") == col("bin"))
        if num_groups == 1 or bins.count() == num_items:
            return packed.drop("fill")
        underfilled = bins.filter(col("fill") < self.capacity * self.nearly_full)
        merged = self._place(
            underfilled.select("item", col("fill").alias("size")), level + 1
        )
        return packed.join(
            merged.toDF("bin", "outer_bin", "shift"), "bin", "left"
        ).select(
            "item",
            coalesce("outer_bin", "bin").alias("bin"),
            (col("offset") + coalesce("shift", lit(0))).alias("offset"),
        )


def pack_best_fit(items: pa.Table, capacity: int) -> pa.Table:
    """Pack (`item`, `size`) rows into bins using best-fit decreasing.

    A bin's id is the id of its first item. `fill` is the final total size of the item's bin.
    """
    items = items.sort_by([("size", "descending"), ("item", "ascending")])
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    # Bit r is set while some bin has exactly r free space, so the best fit is the next set bit.
    free_space_mask = 0
    bins, offsets, bin_sizes = [], [], {}
    for item, size in zip(
        items["item"].to_pylist(), items["size"].to_pylist(), strict=True
    ):
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, bin_id = capacity, item
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        bin_sizes[bin_id] = capacity - free_space + size
        bins_by_free_space[free_space - size].append(bin_id)
        free_space_mask |= 1 << (free_space - size)
    columns = {
        "bin": bins,
        "offset": offsets,
        "fill": [bin_sizes[bin_id] for bin_id in bins],
    }
    return pa.table({"item": items["item"], **columns})


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated binary `ids` and `pieces` metadata."""
    piece = struct("offset", "length", "doc_id", "piece").alias("piece")
    parts = sort_array(collect_list(struct(piece, "ids"))).alias("parts")
    sequences = packed.groupBy("sequence_id").agg(parts)
    ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    return sequences.select(
        "sequence_id", ids.alias("ids"), col("parts.piece").alias("pieces")
    )
