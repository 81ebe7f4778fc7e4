"""Readers for the base relations most queries use, derived from a directory of source tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from starloom.plans import orders, trips
from starloom.schemas import RAW_ORDERS, RAW_TRIPS
from starloom.sources.tables import read_source


def read_clean_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read valid trips and add their tip percentage."""
    return trips.clean_trips(read_source(spark, source_dir, RAW_TRIPS))


def read_delivered_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read delivered, paid order rows and add their order value."""
    return orders.delivered_orders(read_source(spark, source_dir, RAW_ORDERS))


def read_order_fact(
    spark: SparkSession, source_dir: str, only: Column | None = None
) -> DataFrame:
    """Build the order fact without writing it. `only` filters the order rows before the joins."""
    delivered_df = read_delivered_orders(spark, source_dir)
    customers_df = orders.build_customer_dimension(delivered_df)
    products_df = orders.build_product_dimension(delivered_df)
    filtered_df = delivered_df if only is None else delivered_df.filter(only)
    return orders.order_fact(filtered_df, customers_df, products_df)
