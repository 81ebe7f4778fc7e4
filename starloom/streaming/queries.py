"""Queries that run a streaming job over all available source data and return its stored result.

When rerun with the same `warehouse_dir`, a query resumes from its checkpoint with only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.history.runs import RUN_COLUMN
from starloom.schemas import RAW_ORDERS, RAW_TRIPS, TRIP_EXTRACTS
from starloom.sources.tables import stream_source
from starloom.storage.warehouse import Warehouse
from starloom.streaming import orders, trips


def stream_daily_revenue(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the daily revenue table with new trips and return it."""
    warehouse = Warehouse(spark, warehouse_dir)
    source_df = stream_source(spark, source_dir, RAW_TRIPS)
    trips.daily_revenue_job(warehouse, source_df).catch_up()
    return warehouse.read(trips.DAILY_REVENUE)


def stream_trip_windows(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return trip counts and revenue for one-hour windows that slide every 15 minutes."""
    warehouse = Warehouse(spark, warehouse_dir)
    source_df = stream_source(spark, source_dir, RAW_TRIPS)
    trips.windows_job(warehouse, source_df).catch_up()
    return warehouse.read(trips.TRIP_WINDOWS)


def stream_trip_quality(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return counts of accepted and quarantined trips by load date and outcome."""
    warehouse = Warehouse(spark, warehouse_dir)
    source_df = stream_source(spark, source_dir, RAW_TRIPS)
    trips.quality_job(warehouse, source_df).catch_up()
    return trips.count_quality_outcomes(warehouse)


def stream_freshness_breaches(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the gaps between loads that exceeded the source's freshness limits."""
    warehouse = Warehouse(spark, warehouse_dir)
    source_df = stream_source(spark, source_dir, RAW_TRIPS)
    trips.freshness_job(warehouse, source_df).catch_up()
    return warehouse.read(trips.FRESHNESS_BREACHES)


def stream_trip_upsert(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the fact table with the most recently loaded record for each trip."""
    warehouse = Warehouse(spark, warehouse_dir)
    source_df = stream_source(spark, source_dir, TRIP_EXTRACTS)
    trips.upsert_job(warehouse, source_df).catch_up()
    return warehouse.read(trips.LATEST_TRIP_FACT).drop(RUN_COLUMN)


def stream_trip_history(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the SCD Type 2 trip history with new extracts and return it."""
    warehouse = Warehouse(spark, warehouse_dir)
    source_df = stream_source(spark, source_dir, TRIP_EXTRACTS)
    trips.history_job(warehouse, source_df).catch_up()
    return warehouse.read(trips.TRIP_HISTORY)


def stream_customer_dimension(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append new customer and location combinations to the customer dimension and return it."""
    warehouse = Warehouse(spark, warehouse_dir)
    source_df = stream_source(spark, source_dir, RAW_ORDERS)
    orders.customer_dimension_job(warehouse, source_df).catch_up()
    return warehouse.read(orders.CUSTOMER_DIMENSION)


def stream_category_revenue(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return item counts and revenue by month and category, ignoring duplicate order rows."""
    warehouse = Warehouse(spark, warehouse_dir)
    source_df = stream_source(spark, source_dir, RAW_ORDERS)
    orders.category_revenue_job(warehouse, source_df).catch_up()
    return warehouse.read(orders.CATEGORY_REVENUE)
