"""Queries that build the warehouse models from a directory of source tables.

Staging models are registered as views. Other models are written to the warehouse at
`warehouse_dir`, or to a temporary warehouse if omitted, then read back and returned.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starloom.concurrency import run_concurrently
from starloom.history.runs import RUN_COLUMN, iter_runs
from starloom.plans import build, cities, orders, trips
from starloom.plans.staged import (
    read_clean_trips,
    read_delivered_orders,
    read_order_fact,
)
from starloom.schemas import RAW_ORDERS, RAW_TRIPS, TAXI_ZONES, TRIP_EXTRACTS
from starloom.sources.tables import read_source
from starloom.storage.warehouse import Warehouse, register_view


def clean_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return valid trips with their tip percentage."""
    return register_view("clean_trips", read_clean_trips(spark, source_dir))


def clean_trips_strict(
    spark: SparkSession,
    source_dir: str,
    min_distance: float = trips.STRICT_MIN_DISTANCE,
    min_fare: float = trips.STRICT_MIN_FARE,
) -> DataFrame:
    """Return valid trips above the distance and fare thresholds (by default, 1 mile and $5)."""
    raw_df = read_source(spark, source_dir, RAW_TRIPS)
    return register_view(
        "clean_trips_strict", trips.clean_trips(raw_df, min_distance, min_fare)
    )


def trips_with_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every raw trip with its duration in whole hours and its tip percentage."""
    raw_df = read_source(spark, source_dir, RAW_TRIPS)
    return register_view("trips_with_hours", trips.stage_trips_with_hours(raw_df))


def long_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return clean trips over ten miles, without writing a table or registering a view."""
    return trips.filter_long_trips(read_clean_trips(spark, source_dir))


def delivered_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return delivered, paid order rows with their order value."""
    return register_view("delivered_orders", read_delivered_orders(spark, source_dir))


def daily_revenue(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return trip count, revenue, mean distance and mean tip percentage per pickup date.

    Rows are sorted by date descending.
    """
    revenue_df = trips.daily_revenue(read_clean_trips(spark, source_dir))
    return trips.sort_by_date_desc(
        Warehouse(spark, warehouse_dir).store("daily_revenue", revenue_df)
    )


def long_trip_revenue(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return long-trip count, total fares and mean distance per pickup date, newest first."""
    revenue_df = trips.compute_long_trip_revenue(read_clean_trips(spark, source_dir))
    return trips.sort_by_date_desc(
        Warehouse(spark, warehouse_dir).store("long_trip_revenue", revenue_df)
    )


def trip_date_dimension(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return pickup dates with their surrogate key and calendar attributes."""
    dates_df = trips.build_trip_date_dimension(read_clean_trips(spark, source_dir))
    return Warehouse(spark, warehouse_dir).store("trip_date_dimension", dates_df)


def trip_fact(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return one row per clean trip, with a foreign key to the date dimension."""
    fact_df = trips.build_trip_fact(read_clean_trips(spark, source_dir))
    return Warehouse(spark, warehouse_dir).store("trip_fact", fact_df)


def order_date_dimension(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return purchase dates with their surrogate key and calendar attributes."""
    dates_df = orders.build_order_date_dimension(
        read_delivered_orders(spark, source_dir)
    )
    return Warehouse(spark, warehouse_dir).store("order_date_dimension", dates_df)


def customer_dimension(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the distinct combinations of customer, city and state."""
    customers_df = orders.build_customer_dimension(
        read_delivered_orders(spark, source_dir)
    )
    return Warehouse(spark, warehouse_dir).store("customer_dimension", customers_df)


def conformed_customer_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map each customer city spelling to its canonical name within the state."""
    return cities.conform_cities(read_delivered_orders(spark, source_dir))


def product_dimension(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the distinct combinations of product and category."""
    products_df = orders.build_product_dimension(
        read_delivered_orders(spark, source_dir)
    )
    return Warehouse(spark, warehouse_dir).store("product_dimension", products_df)


def order_fact(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return delivered order rows with their customer, product and date dimension keys."""
    return Warehouse(spark, warehouse_dir).store(
        "order_fact", read_order_fact(spark, source_dir)
    )


def order_grain_fact(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return one row per order, counting each item and each payment once."""
    fact_df = orders.build_order_grain_fact(read_delivered_orders(spark, source_dir))
    return Warehouse(spark, warehouse_dir).store("order_grain_fact", fact_df)


def partitioned_mart_refresh(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fully refresh the trip mart from each run's extract and return partition stats per run."""
    warehouse = Warehouse(spark, warehouse_dir)
    build.refresh_trip_mart(warehouse, read_source(spark, source_dir, RAW_TRIPS))
    reports = [
        build.refresh_trip_mart(warehouse, raw_df).select(
            lit(run_no).cast("long").alias(RUN_COLUMN), "*"
        )
        for run_no, raw_df in iter_runs(read_source(spark, source_dir, TRIP_EXTRACTS))
    ]
    return reduce(DataFrame.unionByName, reports)
