"""Customer location history derived from orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from starloom.operators.joins import skew_aware_join
from starloom.operators.windows import SlicedWindow, lag, lead, row_number
from starloom.plans.orders import PURCHASED_AT
from starloom.storage.scratch import materialize


def build_location_history(orders: DataFrame) -> DataFrame:
    """Build an SCD Type 2 customer dimension with a new version for each location change.

    Ties on purchase time are broken by state, then city, ascending with nulls last. Most customers
    never move and are resolved by a single aggregation; only the rest are sorted by time.
    """
    order_locations = orders.dropna(subset=["customer_id", PURCHASED_AT]).select(
        "customer_id",
        col(PURCHASED_AT).alias("valid_from"),
        struct(
            col("customer_state").isNull().alias("lacks_state"),
            "customer_state",
            col("customer_city").isNull().alias("lacks_city"),
            "customer_city",
        ).alias("location"),
    )
    customers = materialize(
        order_locations.groupBy("customer_id").agg(
            F.min("valid_from").alias("valid_from"),
            F.min("location").alias("location"),
            (F.min("location") != F.max("location")).alias("has_moved"),
        )
    )
    unchanged_customers = customers.filter(~col("has_moved")).withColumn(
        "version_no", lit(1)
    )
    changed_ids = materialize(customers.filter("has_moved").select("customer_id"))
    versions = _build_location_versions(
        skew_aware_join(order_locations, changed_ids, ["customer_id"], "inner")
    )
    return versions.unionByName(unchanged_customers, allowMissingColumns=True).select(
        "customer_id",
        col("version_no").cast("int"),
        "location.customer_state",
        "location.customer_city",
        "valid_from",
        "valid_to",
    )


def _build_location_versions(order_locations: DataFrame) -> DataFrame:
    location = col("location")
    deduplicated = order_locations.groupBy("customer_id", "valid_from").agg(
        F.min(location).alias("location")
    )
    window = SlicedWindow(["customer_id"], ["valid_from"])
    with_previous = window.apply(window.slice(deduplicated), previous=lag(location))
    location_changes = with_previous.filter(~location.eqNullSafe(col("previous")))
    return window.apply(
        location_changes, version_no=row_number(), valid_to=lead(col("valid_from"))
    )
