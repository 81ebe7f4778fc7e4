"""Product reports: top sellers and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, lit, row_number

from starloom.functions.amounts import safe_divide
from starloom.operators.components import assign_component_groups
from starloom.operators.cooccurrence import (
    find_cooccurring_pairs,
    find_equivalent_items,
)
from starloom.operators.joins import null_safe_join
from starloom.plans.orders import CATEGORY
from starloom.reports.sales import revenue
from starloom.storage.scratch import materialize


def get_top_products_per_category(orders: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each category's `top_n` products by revenue and their revenue share, breaking ties by ID."""
    sales = orders.dropna(subset=["product_id", "total_order_value"])
    product_totals = sales.groupBy(CATEGORY, "product_id").agg(revenue())
    category_totals = product_totals.groupBy(CATEGORY).agg(
        F.sum("revenue").alias("category_revenue")
    )
    # Spark also applies the row_number limit before the shuffle, so a category's task receives
    # only the top N rows from each partition.
    rank_window = Window.partitionBy(CATEGORY).orderBy(desc("revenue"), "product_id")
    top_products = product_totals.withColumn(
        "product_rank", row_number().over(rank_window)
    ).filter(col("product_rank") <= top_n)
    revenue_share = safe_divide(col("revenue"), col("category_revenue")).alias(
        "revenue_share"
    )
    return null_safe_join(top_products, category_totals, [CATEGORY]).select(
        CATEGORY, "product_rank", "product_id", "revenue", revenue_share
    )


def find_copurchased_pairs(orders: DataFrame) -> DataFrame:
    """Find product pairs that co-occur in at least two orders and compute their lift."""
    basket_items = _build_baskets(orders)
    order_count = basket_items.agg(count_distinct("basket").cast("double")).scalar()
    pairs = find_cooccurring_pairs(basket_items).toDF(
        "product_a", "product_b", "shared_orders", "orders_a", "orders_b"
    )
    lift_denominator = col("orders_a").cast("double") * col("orders_b")
    return pairs.withColumn(
        "lift", safe_divide(col("shared_orders") * order_count, lift_denominator)
    )


def cluster_product_families(orders: DataFrame, min_percent: int = 2) -> DataFrame:
    """Assign each product to a family, defined as a connected component of the co-purchase graph.

    Two products share an edge if they co-occur in at least two orders and in at least `min_percent`
    percent of each product's orders. This threshold stops a bestseller from connecting everything.
    Products with identical order sets are always connected, so only one representative is used
    to generate pairs.
    """
    basket_items = _build_baskets(orders)
    equivalent_items = materialize(
        find_equivalent_items(basket_items).filter(col("item") != col("twin"))
    )
    representative_items = materialize(
        basket_items.join(equivalent_items, "item", "left_anti")
    )
    edges = (
        find_cooccurring_pairs(representative_items, min_percent=min_percent)
        .select("a", "b")
        .union(equivalent_items)
    )
    nodes = basket_items.select(
        col("item").alias("node"), lit(1).alias("weight")
    ).distinct()
    return assign_component_groups(nodes, edges).select(
        col("node").alias("product_id"),
        col("group_id").alias("family_id"),
        col("group_weight").alias("family_size"),
    )


def _build_baskets(orders: DataFrame) -> DataFrame:
    """Materialize the distinct products of each order as (`basket`, `item`) rows."""
    basket_items = orders.select("order_id", "product_id").toDF("basket", "item")
    return materialize(basket_items.dropna().distinct())
