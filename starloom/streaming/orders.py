"""Streaming jobs for order rows, which may be redelivered at any time.

Deduplication needs every row seen so far. That state is as large as the data, so it is kept in a
warehouse table instead of the state store, and each micro-batch reads only the partitions it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod, xxhash64, year

from starloom.functions.amounts import total
from starloom.functions.dates import month_start
from starloom.operators.joins import anti_join, prefilter_by_keys, semi_join
from starloom.plans.orders import (
    CATEGORY,
    CUSTOMER_COLUMNS,
    PURCHASED_AT,
    delivered_orders,
    item_value,
)
from starloom.storage.keyed import KeyedTable
from starloom.storage.scratch import materialize
from starloom.storage.table import Batch
from starloom.storage.warehouse import Warehouse
from starloom.streaming.job import StreamJob

# No batch job writes to these tables, so streaming and batch jobs can share a warehouse.
CUSTOMER_DIMENSION = "live_customer_dimension"
CATEGORY_REVENUE = "category_revenue"
COUNTED_ITEMS = "counted_order_items"

# Lookups of stored rows depend on the bucket count, so it cannot change for an existing table.
CUSTOMER_BUCKETS = 32

_ITEM_KEY_COLUMNS = [
    "order_id",
    "item_no",
    "product_id",
    CATEGORY,
    PURCHASED_AT,
    "price",
    "freight_value",
]


def customer_dimension_job(warehouse: Warehouse, raw: DataFrame) -> StreamJob:
    """Create a job that adds each distinct (customer, city, state) to the dimension once."""
    bucket = pmod(xxhash64(*CUSTOMER_COLUMNS), lit(CUSTOMER_BUCKETS))
    table = KeyedTable(warehouse.table(CUSTOMER_DIMENSION), CUSTOMER_COLUMNS, bucket)
    customers_df = delivered_orders(raw).select(*CUSTOMER_COLUMNS)

    def append_new_customers(batch_df: DataFrame, batch: Batch) -> None:
        table.append(_filter_new_rows(batch_df, table), batch)

    return StreamJob(warehouse, CUSTOMER_DIMENSION, customers_df, append_new_customers)


def category_revenue_job(warehouse: Warehouse, raw: DataFrame) -> StreamJob:
    """Create a job that maintains deduplicated item counts and revenue by month and category."""
    group_keys = ["purchase_month", CATEGORY]
    totals_table = KeyedTable(
        warehouse.table(CATEGORY_REVENUE), group_keys, year("purchase_month")
    )
    dedup_table = KeyedTable(
        warehouse.table(COUNTED_ITEMS), _ITEM_KEY_COLUMNS, month_start(PURCHASED_AT)
    )

    def update_totals(batch_df: DataFrame, batch: Batch) -> None:
        new_items_df = materialize(_filter_new_rows(batch_df, dedup_table))
        updates_df = new_items_df.groupBy(
            month_start(PURCHASED_AT).alias("purchase_month"), CATEGORY
        ).agg(count("*").alias("item_count"), total(item_value()).alias("revenue"))
        if totals_table.table.exists():
            updates_df = (
                updates_df.unionByName(
                    semi_join(totals_table.near(updates_df), updates_df, group_keys)
                )
                .groupBy(*group_keys)
                .agg(
                    F.sum("item_count").alias("item_count"),
                    total("revenue").alias("revenue"),
                )
            )
        # Write totals first: if interrupted, a replay finds the same items and only appends them.
        totals_table.upsert(updates_df, batch=batch)
        dedup_table.append(new_items_df, batch)

    items_df = delivered_orders(raw).select(*_ITEM_KEY_COLUMNS)
    return StreamJob(warehouse, CATEGORY_REVENUE, items_df, update_totals)


def _filter_new_rows(df: DataFrame, target: KeyedTable) -> DataFrame:
    if not target.table.exists():
        return df.distinct()
    distinct_df = materialize(df.distinct())
    return anti_join(
        distinct_df,
        prefilter_by_keys(target.near(distinct_df), distinct_df, target.keys),
        target.keys,
    )
