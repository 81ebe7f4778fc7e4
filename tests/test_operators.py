"""Tests for the generic operators against brute-force results, using large-data query plans."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from itertools import combinations, pairwise
from random import Random

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from starloom.operators import windows
from starloom.operators.components import connected_components
from starloom.operators.cooccurrence import find_cooccurring_pairs
from starloom.operators.joins import skew_aware_join, prefilter_by_keys
from starloom.operators.proximity import cluster_by_proximity
from starloom.operators.sketches import find_frequent_values
from starloom.reports.products import cluster_product_families
from starloom.storage.scratch import materialize
from tests.support.comparing import assert_same_rows, collect_sorted_rows
from tests.support.sessions import settings

pytestmark = pytest.mark.usefixtures("as_if_large")


def brute_force_connected_components(edges: Iterable[tuple]) -> set[frozenset]:
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return {members for members in component_by_node.values() if len(members) > 1}


def get_max_partition_fraction(df: DataFrame, partition_col: object) -> float:
    sizes = Counter(row[0] for row in df.select(partition_col, "*").collect())
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("how", ["left", "inner"])
def test_skew_aware_join_matches_native_join_and_distributes_hot_and_null_keys(
    spark, how
):
    row_id = col("id")
    join_key = when(row_id % 10 < 6, 7).when(row_id % 10 == 6, row_id % 500).cast("int")
    skewed_df = spark.range(0, 20_000, 1, 8).withColumn("key", join_key)
    lookup_df = spark.range(600).select(
        (row_id % 300).alias("key"), row_id.alias("value")
    )
    joined_df = skew_aware_join(skewed_df, lookup_df, ["key"], how)
    assert_same_rows(
        joined_df.collect(), skewed_df.join(lookup_df, "key", how).collect()
    )
    assert get_max_partition_fraction(joined_df, spark_partition_id()) < 0.45


def test_skew_aware_join_with_row_counts_distributes_hot_key_from_single_partition(
    spark,
):
    join_key = greatest(col("id"), lit(19_000))
    skewed_df = materialize(spark.range(0, 20_000, 1, 1).withColumn("key", join_key))
    counts_df = skewed_df.groupBy("key").count()
    joined_df = skew_aware_join(skewed_df, counts_df, ["key"], row_count="count")
    assert_same_rows(joined_df.collect(), skewed_df.join(counts_df, "key").collect())
    assert get_max_partition_fraction(joined_df, spark_partition_id()) < 0.45


@pytest.mark.parametrize(
    ("broadcast_limit", "kept"), [("1m", 5000), ("4k", 8192), ("-1", 100_000)]
)
def test_prefilter_uses_keys_or_blocks_within_broadcast_threshold(
    spark, broadcast_limit, kept
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        filtered_df = prefilter_by_keys(
            spark.range(-50_000, 50_000), spark.range(-2000, 3000), ["id"]
        )
    assert filtered_df.filter("id BETWEEN -2000 AND 2999").count() == 5000
    assert filtered_df.count() == kept


@pytest.mark.parametrize("groups", [[], ["group"]])
def test_sliced_windows_match_native_windows(spark, groups):
    row_id, value = col("id"), col("value")
    group = when(row_id % 4 == 0, row_id % 37).when(row_id % 4 == 1, 5)
    df = spark.range(3000).withColumns({"group": group, "value": F.hash(row_id) % 100})
    sliced_window = windows.SlicedWindow(groups, ["id"])
    actual_df = sliced_window.over(
        df,
        position=windows.row_number(),
        running=windows.running_sum(value),
        total=windows.group_sum(value),
        least=windows.running_min(when(value > 90, value)),
        previous=windows.lag(value),
        following=windows.lead(value),
    )
    native_window = Window.partitionBy(*groups).orderBy("id")
    expected_df = df.select(
        "*",
        row_number().over(native_window),
        F.sum(value).over(native_window),
        F.sum(value).over(Window.partitionBy(*groups)),
        F.min(when(value > 90, value)).over(native_window),
        lag(value).over(native_window),
        lead(value).over(native_window),
    )
    assert_same_rows(actual_df.collect(), expected_df.collect())
    assert (
        get_max_partition_fraction(sliced_window.slice(df), windows.SLICE_COLUMN) < 0.25
    )


@pytest.mark.parametrize("chunk_edges", [100, 10_000])
def test_connected_components_of_chains_stars_and_random_edges(spark, chunk_edges):
    rng = Random(1)
    edges = list(pairwise(rng.sample(range(400), 400)))
    edges += [(1000, leaf) for leaf in range(1001, 1200)]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)
    ]
    edges += [(5000, 5000), (1001, 1000)]
    labels_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), chunk_edges
    )
    components = labels_df.groupBy("component").agg(collect_list("node")).collect()
    assert {
        frozenset(members) for _, members in components
    } == brute_force_connected_components(edges)


@pytest.mark.parametrize("large_basket", [3, 1000])
def test_cooccurring_pairs_match_brute_force_across_basket_size_thresholds(
    spark, large_basket
):
    rng = Random(2)
    baskets = [
        rng.sample(range(60), rng.choice([1, 2, 3, 5, 5, 40])) for _ in range(30)
    ]
    baskets += [*baskets[:8], *[list(range(55, 70))] * 2]
    entries = [(basket, item) for basket, items in enumerate(baskets) for item in items]
    pair_counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    entries_df = spark.createDataFrame(entries, "basket int, item int")
    item_counts = Counter(item for _, item in entries)
    expected = sorted(
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n > 1
    )
    assert (
        collect_sorted_rows(find_cooccurring_pairs(entries_df, large_basket))
        == expected
    )
    expected_filtered = [
        pair for pair in expected if 100 * pair[2] >= 60 * max(pair[3:])
    ]
    assert (
        collect_sorted_rows(
            find_cooccurring_pairs(entries_df, large_basket, min_percent=60)
        )
        == expected_filtered
    )


def test_product_families_avoid_pair_explosion_for_large_orders(spark):
    first_df, second_df = (
        spark.range(start, start + 20_000)
        .select(lit(order_id), "id")
        .toDF("order_id", "product_id")
        for order_id, start in (("first", 0), ("second", 10))
    )
    sizes_df = (
        cluster_product_families(first_df.union(second_df))
        .groupBy("family_size")
        .count()
    )
    assert collect_sorted_rows(sizes_df) == [(1, 20), (19_990, 19_990)]


def test_cooccurrence_avoids_pair_explosion_for_large_basket(spark):
    item = col("id")
    baskets = explode(array(lit(-1), floor(item / 2)))
    entries_df = spark.range(200_000).select(
        baskets.alias("basket"), item.alias("item")
    )
    assert collect_sorted_rows(
        find_cooccurring_pairs(entries_df).groupBy("shared").count()
    ) == [(2, 100_000)]


def test_cooccurrence_deduplicates_large_baskets_before_pairing(spark):
    entries_df = spark.range(1000 * 500).selectExpr(
        "id div 1000 AS basket", "id % 1000 AS item"
    )
    assert collect_sorted_rows(
        find_cooccurring_pairs(entries_df).groupBy("shared").count()
    ) == [(500, 1000 * 999 // 2)]


def test_proximity_clusters_match_brute_force(spark):
    rng, max_distance = Random(3), 5
    points = [
        (n, n % 2, rng.randrange(-70, 70), rng.randrange(-70, 70)) for n in range(900)
    ]
    edges = [
        (p[0], q[0])
        for p, q in combinations(points, 2)
        if p[1] == q[1]
        and abs(p[2] - q[2]) <= max_distance
        and abs(p[3] - q[3]) <= max_distance
    ]
    clusters = brute_force_connected_components(edges)
    expected = [
        (n, min(cluster), len(cluster)) for cluster in clusters for n in cluster
    ]
    points_df = spark.createDataFrame(points, "id long, plane int, x long, y long")
    assert_same_rows(
        cluster_by_proximity(points_df, ["plane"], max_distance).collect(), expected
    )


def test_proximity_clustering_avoids_pair_explosion_for_dense_points(spark):
    points_df = spark.range(200_000).withColumns(
        {"plane": lit(1), "x": F.hash("id") % 1000, "y": xxhash64("id") % 1000}
    )
    clusters_df = (
        cluster_by_proximity(points_df, ["plane"], 1000)
        .groupBy("cluster_id", "cluster_size")
        .count()
    )
    assert collect_sorted_rows(clusters_df) == [(0, 200_000, 200_000)]


def test_frequent_values_stay_within_error_bounds_on_sketch_overflow(spark):
    row_count = 1_000_000
    bucket = col("id") % 10_000
    value = when(bucket < 51, "in").when(bucket < 90, "out").when(bucket < 3090, "")
    values_df = spark.range(0, row_count, 1, 16).select(
        value.otherwise(F.hex("id")).alias("key")
    )
    frequent_df = find_frequent_values(
        values_df, ["key"], min_share=0.005, tolerance=0.001
    )
    approx_counts = dict(collect_sorted_rows(frequent_df, "key_value", "approx_rows"))
    assert approx_counts == pytest.approx(
        {"in": 5_100, "": 300_000}, abs=0.0005 * row_count
    )
