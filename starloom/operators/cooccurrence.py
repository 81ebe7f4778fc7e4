"""Exact co-occurrence counts for item pairs that share at least two baskets of any size.

Items that occur in only one basket are dropped up front. In small baskets, pair generation has a
bounded cost per item. Large baskets are first pruned in two further ways, both lossless:

- Identical baskets are deduplicated, paired once and weighted by their number of copies.
- Two items that share two baskets must share one that is neither item's largest. Each item is
  therefore excluded from pairing in its largest basket, which is only probed for candidates from
  other baskets, so a single huge basket generates no pairs. This is prefix filtering (Bayardo, Ma
  and Srikant, "Scaling up all pairs similarity search", 2007).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from starloom.operators.joins import skew_aware_join
from starloom.storage.scratch import materialize

LARGE_BASKET_SIZE = 64


def find_cooccurring_pairs(
    basket_items: DataFrame,
    size_threshold: int = LARGE_BASKET_SIZE,
    min_percent: int = 0,
) -> DataFrame:
    """Return item pairs `a` < `b` that share two or more baskets, with the count as `shared`.

    `baskets_a` and `baskets_b` are each item's basket count. `shared` must be at least
    `min_percent` percent of both; pairs whose counts differ too much to qualify are pruned early.
    `basket_items` must hold materialized, distinct (basket, item) rows. `size_threshold`, above
    which a basket counts as large, affects only the execution strategy, not the result.
    """
    item_counts = basket_items.groupBy("item").agg(count("*").alias("baskets"))
    recurring = materialize(item_counts.filter(col("baskets") > 1))
    with_counts = skew_aware_join(
        basket_items, recurring, ["item"], "inner", row_count="baskets"
    )
    # Pack each item with its basket count to avoid joining the counts back onto the pairs.
    basket_items = materialize(
        with_counts.select("basket", struct("item", "baskets").alias("item"))
    )

    basket_sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    large_baskets = materialize(basket_sizes.filter(col("size") > size_threshold))
    min_shared_x100 = greatest("a.baskets", "b.baskets") * min_percent
    pair_filter = least("a.baskets", "b.baskets") * 100 >= min_shared_x100
    if large_baskets.isEmpty():
        left, right = (
            basket_items.withColumnRenamed("item", side) for side in ("a", "b")
        )
        pairs = _count_pairs(left, right, lit(1), pair_filter)
    else:
        with_sizes = materialize(
            skew_aware_join(basket_items, large_baskets, ["basket"], row_count="size")
        )
        pairs = _count_pairs_probing_largest(
            materialize(_deduplicate_large_baskets(with_sizes)),
            size_threshold,
            pair_filter,
        )
    return pairs.filter(
        (col("shared") > 1) & (col("shared") * 100 >= min_shared_x100)
    ).select(
        *[col(f"{side}.item").alias(side) for side in ("a", "b")],
        "shared",
        *[col(f"{side}.baskets").alias(f"baskets_{side}") for side in ("a", "b")],
    )


def find_equivalent_items(basket_items: DataFrame) -> DataFrame:
    """Map each `item` in two or more baskets to `twin`, the minimum item with the same basket set.

    Equivalent items co-occur equally often with any other item, so one can represent the group.
    """
    items = materialize(
        basket_items.groupBy("item")
        .agg(count("*").alias("baskets"), _set_fingerprint("basket"))
        .filter(col("baskets") > 1)
    )
    keys = ["baskets", "fingerprint"]
    groups = items.groupBy(*keys).agg(
        F.min("item").alias("twin"), count("*").alias("items")
    )
    return skew_aware_join(items, materialize(groups), keys, row_count="items").select(
        "item", "twin"
    )


def _set_fingerprint(column: str) -> Column:
    """Aggregate a column of distinct values into an order-independent 128-bit fingerprint."""
    hashes = [bit_xor(xxhash64(lit(seed), column)) for seed in (1, 2)]
    return struct(*hashes).alias("fingerprint")


def _deduplicate_large_baskets(basket_items: DataFrame) -> DataFrame:
    """Deduplicate large baskets by size and 128-bit fingerprint, counting their `copies`."""
    is_small = col("size").isNull()
    unique_baskets = (
        basket_items.filter(~is_small)
        .groupBy("basket", "size")
        .agg(_set_fingerprint("item"))
        .groupBy("size", "fingerprint")
        .agg(F.min("basket").alias("basket"), count("*").alias("copies"))
    )
    return (
        skew_aware_join(
            basket_items,
            materialize(unique_baskets.select("basket", "copies")),
            ["basket"],
        )
        .filter(is_small | col("copies").isNotNull())
        .fillna(1, "copies")
    )


def _count_pairs_probing_largest(
    basket_items: DataFrame, tile_width: int, pair_filter: Column
) -> DataFrame:
    # A duplicated basket yields qualifying pairs on its own, so it is exempt from prefix filtering.
    large_basket_items = materialize(
        basket_items.filter(col("size").isNotNull() & (col("copies") == 1))
    )
    largest = materialize(
        large_basket_items.groupBy("item").agg(
            max_by("basket", struct("size", "basket")).alias("aside")
        )
    )
    prefixes = skew_aware_join(basket_items, largest, ["item"]).filter(
        ~col("basket").eqNullSafe(col("aside"))
    )
    pairs = materialize(_count_tiled_pairs(prefixes, tile_width, pair_filter))
    # Both sides of these joins are plain shuffles, so AQE can split skewed partitions.
    for side, other_side in (("a", "b"), ("b", "a")):
        pairs = pairs.join(largest.toDF(side, f"aside_{side}"), side, "left")
        members = large_basket_items.select(
            col("basket").alias(f"aside_{side}"),
            col("item").alias(other_side),
            col("basket").alias(f"found_{side}"),
        )
        pairs = pairs.join(members, [f"aside_{side}", other_side], "left")
    matched_baskets = array_distinct(array_compact(array("found_a", "found_b")))
    return pairs.select(
        "a", "b", (col("shared") + size(matched_baskets)).alias("shared")
    )


def _count_tiled_pairs(
    basket_items: DataFrame, tile_width: int, pair_filter: Column
) -> DataFrame:
    """Count pairs, splitting each pruned large basket into tiles to distribute it across tasks."""
    n_tiles = coalesce(ceil(col("size") / tile_width), lit(1))
    item_tile = pmod(xxhash64("item"), n_tiles)
    all_tiles = explode(sequence(lit(0), n_tiles - 1))
    tiled = basket_items.select("copies", "basket", "item", item_tile, all_tiles)
    left = tiled.toDF("copies", "basket", "a", "i", "j")
    right = tiled.drop("copies").toDF("basket", "b", "j", "i")
    return _count_pairs(left, right, col("copies"), pair_filter)


def _count_pairs(
    left: DataFrame, right: DataFrame, weight: Column, pair_filter: Column
) -> DataFrame:
    join_keys = [name for name in right.columns if name != "b"]
    # Force a sort-merge join: a broadcast would confine pairing to the other side's few scan tasks.
    pairs = left.join(right.hint("merge"), join_keys).filter(col("a") < col("b"))
    return (
        pairs.filter(pair_filter).groupBy("a", "b").agg(F.sum(weight).alias("shared"))
    )
