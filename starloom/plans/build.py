"""Full builds of the trip warehouse and the order star schema.

Each table is replaced atomically, so an interrupted build leaves every table readable and can
be rerun.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from starloom.concurrency import run_concurrently
from starloom.functions.amounts import total
from starloom.history.changes import daily_revenue_table
from starloom.history.incremental import INCREMENTAL_FACT, update_trip_fact
from starloom.plans import orders, trips
from starloom.schemas import TOTAL
from starloom.storage.scratch import scratch_scope
from starloom.storage.warehouse import Warehouse, register_view

TRIP_MART = "trip_fact_by_date"

# Maps each relation in the trip build to its control total column.
TRIP_RELATIONS = {
    "clean_trips": "fare_amount",
    "clean_trips_strict": "fare_amount",
    "trips_with_hours": "fare_amount",
    "daily_revenue": "total_revenue",
    "long_trip_revenue": "long_trip_revenue",
    "trip_date_dimension": None,
    "location_dimension": None,
    "trip_fact": "fare_amount",
    INCREMENTAL_FACT: "fare_amount",
}

# Maps each relation in the order build to its (key column, control total column).
ORDER_RELATIONS = {
    "delivered_orders": ("order_id", "payment_value"),
    "customer_dimension": ("customer_id", None),
    "product_dimension": ("product_id", None),
    "order_date_dimension": ("full_date", None),
    "order_fact": ("order_id", "payment_value"),
}


def create_trip_views(raw_trips: DataFrame) -> dict[str, DataFrame]:
    """Return the staging views over the raw trips, keyed by name."""
    return {
        "clean_trips": trips.clean_trips(raw_trips),
        "clean_trips_strict": trips.clean_trips(
            raw_trips, trips.STRICT_MIN_DISTANCE, trips.STRICT_MIN_FARE
        ),
        "trips_with_hours": trips.stage_trips_with_hours(raw_trips),
    }


def create_order_views(raw_orders: DataFrame) -> dict[str, DataFrame]:
    """Return the staging view over the raw orders, keyed by name."""
    return {"delivered_orders": orders.delivered_orders(raw_orders)}


def build_trip_warehouse(
    warehouse: Warehouse,
    raw_trips: DataFrame,
    zones: DataFrame | None,
    only: Collection[str] = TRIP_RELATIONS.keys(),
) -> None:
    """Register the three trip views, replace five tables and update the incremental fact table.

    The fact table is written after its date dimension, so an interruption leaves no orphaned date
    keys. The other tables are written concurrently. `only` restricts which tables are written.
    If `zones` is None, the location dimension is left unchanged.
    """
    clean_df = _register_views(create_trip_views(raw_trips))["clean_trips"]

    def make_replace_step(name: str, df: DataFrame) -> dict[str, Callable[[], None]]:
        return {name: partial(warehouse.table(name).replace, df)}

    def run_sequentially(steps: Mapping[str, Callable[[], None]]) -> None:
        for name, step in steps.items():
            if name in only:
                step()

    daily_revenue_df = trips.daily_revenue(clean_df)
    chains = [
        make_replace_step(
            "trip_date_dimension", trips.build_trip_date_dimension(clean_df)
        )
        | make_replace_step("trip_fact", trips.build_trip_fact(clean_df)),
        make_replace_step(
            "long_trip_revenue", trips.compute_long_trip_revenue(clean_df)
        ),
        {
            "daily_revenue": partial(
                daily_revenue_table(warehouse).replace, daily_revenue_df
            )
        },
        {INCREMENTAL_FACT: partial(update_trip_fact, warehouse, raw_trips)},
    ]
    if zones is not None:
        chains.append(
            make_replace_step(
                "location_dimension", trips.build_location_dimension(zones)
            )
        )
    run_concurrently(
        warehouse.spark, *[partial(run_sequentially, chain) for chain in chains]
    )


def build_order_star(warehouse: Warehouse, raw_orders: DataFrame) -> None:
    """Register the delivered orders view, then replace the three dimensions and lastly the fact."""
    delivered_df = _register_views(create_order_views(raw_orders))["delivered_orders"]
    warehouse.store_all(
        {
            "customer_dimension": orders.build_customer_dimension(delivered_df),
            "product_dimension": orders.build_product_dimension(delivered_df),
            "order_date_dimension": orders.build_order_date_dimension(delivered_df),
        }
    )
    customers_df = warehouse.read("customer_dimension")
    products_df = warehouse.read("product_dimension")
    with scratch_scope():
        warehouse.table("order_fact").replace(
            orders.order_fact(delivered_df, customers_df, products_df)
        )


def refresh_trip_mart(warehouse: Warehouse, raw_trips: DataFrame) -> DataFrame:
    """Overwrite the trip fact partitioned by pickup date and return per-partition statistics."""
    fact_df = trips.build_trip_fact(trips.clean_trips(raw_trips)).select(
        "*", trips.pickup_date()
    )
    stored_df = warehouse.store(TRIP_MART, fact_df, partition_by=["pickup_date"])
    return stored_df.groupBy("pickup_date").agg(
        count("*").alias("row_count"),
        F.min("trip_id").alias("min_trip_id"),
        F.max("trip_id").alias("max_trip_id"),
        _control_total("total_amount"),
    )


def summarize_trip_build(warehouse: Warehouse) -> DataFrame:
    """Read back a completed trip build and return each relation's row count and control total."""
    metrics = {
        name: [_control_total(amount_col)]
        for name, amount_col in TRIP_RELATIONS.items()
    }
    return _summarize_relations(warehouse, metrics)


def summarize_order_build(warehouse: Warehouse) -> DataFrame:
    """Return row counts, distinct key counts and control totals for a completed order build."""
    metrics = {
        name: [count_distinct(key).alias("distinct_keys"), _control_total(amount_col)]
        for name, (key, amount_col) in ORDER_RELATIONS.items()
    }
    return _summarize_relations(warehouse, metrics)


def _register_views(views: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    return {name: register_view(name, df) for name, df in views.items()}


def _control_total(amount_col: str | None) -> Column:
    return (total(amount_col) if amount_col else lit(None).cast(TOTAL)).alias(
        "control_total"
    )


def _summarize_relations(
    warehouse: Warehouse, metrics: Mapping[str, list[Column]]
) -> DataFrame:
    summaries = []
    for name, aggregates in metrics.items():
        is_table = warehouse.table(name).exists()
        df = warehouse.read(name) if is_table else warehouse.spark.table(name)
        summaries.append(
            df.agg(
                lit(name).alias("relation"),
                lit("table" if is_table else "view").alias("kind"),
                count("*").alias("row_count"),
                *aggregates,
            )
        )
    return reduce(DataFrame.unionByName, summaries)
