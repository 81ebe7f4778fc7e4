"""Query entry points that run data quality checks and audits on a directory of source tables."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starloom.concurrency import run_concurrently
from starloom.operators import checks
from starloom.operators.profile import profile_columns
from starloom.plans import build
from starloom.plans.staged import (
    read_clean_trips,
    read_delivered_orders,
    read_order_fact,
)
from starloom.quality import loads, orders, trips
from starloom.quality.warehouse import (
    CHECKED_RELATIONS,
    FOREIGN_KEY_RELATIONS,
    TRIP_AMOUNT_COLUMNS,
    audit_foreign_keys,
    check_warehouse,
    count_failures_by_key,
    store_failed_rows,
)
from starloom.schemas import BUILD_RUNS, RAW_ORDERS, RAW_TRIPS, RUN_LOG, TRIP_EXTRACTS
from starloom.sources.tables import read_source
from starloom.storage.warehouse import Warehouse


def warehouse_check_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a temporary warehouse and report the failure count for each declared check."""
    return check_warehouse(*_build_temp_warehouse(spark, source_dir, CHECKED_RELATIONS))


def failed_check_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a temporary warehouse, store the rows that fail its checks, and count them by key."""
    failure_store = Warehouse(spark)
    store_failed_rows(
        *_build_temp_warehouse(spark, source_dir, CHECKED_RELATIONS), failure_store
    )
    return count_failures_by_key(failure_store)


def star_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a temporary warehouse and count null and orphaned foreign keys in both fact tables."""
    warehouse, _ = _build_temp_warehouse(spark, source_dir, FOREIGN_KEY_RELATIONS)
    return audit_foreign_keys(warehouse)


def duplicate_order_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return duplicate order IDs in the order fact table, with their row counts."""
    return checks.find_duplicates(read_order_fact(spark, source_dir), "order_id")


def null_order_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return delivered order rows with a null price."""
    return checks.find_nulls(read_delivered_orders(spark, source_dir), "price")


def negative_trip_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return clean trips with a negative fare, tip or total."""
    return checks.find_negatives(
        read_clean_trips(spark, source_dir), "trip_id", TRIP_AMOUNT_COLUMNS
    )


def negative_order_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order fact rows with a negative payment."""
    fact = read_order_fact(
        spark, source_dir, only=checks.any_negative(["payment_value"])
    )
    return fact.select("order_id", "payment_value")


def source_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check the freshness of the raw trip table at each build run."""
    extracts = read_source(spark, source_dir, TRIP_EXTRACTS)
    return loads.check_freshness_per_run(
        extracts, read_source(spark, source_dir, BUILD_RUNS)
    )


def source_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile nulls, distinct values, skew and numeric range for each column of both raw sources."""
    trip_profile, order_profile = (
        profile_columns(read_source(spark, source_dir, source)).select(
            lit(source.name).alias("table_name"), "*"
        )
        for source in (RAW_TRIPS, RAW_ORDERS)
    )
    return trip_profile.unionByName(order_profile)


def late_arriving_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize late-arriving trips and the number of published dates each load affects."""
    return loads.summarize_late_arrivals(read_source(spark, source_dir, RAW_TRIPS))


def missed_load_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find date ranges with no successful load and count the trips delayed by each."""
    run_log = read_source(spark, source_dir, RUN_LOG)
    return loads.missed_load_days(run_log, read_source(spark, source_dir, RAW_TRIPS))


def trip_filter_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count trips dropped by each validation rule and kept by each staging view, per load date."""
    return trips.compute_filter_funnel(read_source(spark, source_dir, RAW_TRIPS))


def fare_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return clean trips whose fare is an outlier for their distance."""
    return trips.find_fare_outliers(read_clean_trips(spark, source_dir))


def duplicate_ride_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster near-duplicate trips that record the same ride under different IDs."""
    return trips.find_duplicate_rides(read_source(spark, source_dir, RAW_TRIPS))


def dimension_key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find customer and product IDs whose conflicting attributes fan out order fact rows."""
    return orders.find_dimension_key_conflicts(read_delivered_orders(spark, source_dir))


def order_payment_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return delivered orders whose payments do not match their item totals."""
    return orders.find_unreconciled_orders(read_delivered_orders(spark, source_dir))


def order_revenue_inflation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute how much repeated order rows overstate revenue, per month."""
    return orders.compute_revenue_inflation(read_delivered_orders(spark, source_dir))


def _build_temp_warehouse(
    spark: SparkSession, source_dir: str, needed: Collection[str]
) -> tuple[Warehouse, dict[str, DataFrame]]:
    """Build a warehouse with at least the `needed` relations and return it with its staging views."""
    raw_trips = read_source(spark, source_dir, RAW_TRIPS)
    raw_orders = read_source(spark, source_dir, RAW_ORDERS)
    warehouse = Warehouse(spark)
    run_concurrently(
        spark,
        partial(build.build_order_star, warehouse, raw_orders),
        partial(build.build_trip_warehouse, warehouse, raw_trips, None, needed),
    )
    return warehouse, build.create_trip_views(raw_trips) | build.create_order_views(
        raw_orders
    )
