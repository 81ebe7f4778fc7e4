"""Order audits: join fan-out in the fact table, revenue inflation and payment reconciliation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from starloom.functions.amounts import safe_divide, sum_or_zero
from starloom.functions.dates import month_start
from starloom.plans.orders import (
    CUSTOMER_COLUMNS,
    PRODUCT_COLUMNS,
    PURCHASED_AT,
    compute_order_totals,
)


def find_dimension_key_conflicts(orders: DataFrame) -> DataFrame:
    """Find customer and product IDs that map to more than one set of attributes."""
    customer_conflicts = _find_key_conflicts(orders, "customer", CUSTOMER_COLUMNS)
    return customer_conflicts.unionByName(
        _find_key_conflicts(orders, "product", PRODUCT_COLUMNS)
    )


def find_unreconciled_orders(orders: DataFrame) -> DataFrame:
    """Find orders whose payments differ from the total price and freight of their items."""
    difference = col("paid_value") - col("due_value")
    return (
        compute_order_totals(orders)
        .filter(difference != 0)
        .select("order_id", "due_value", "paid_value", difference.alias("difference"))
    )


def compute_revenue_inflation(orders: DataFrame) -> DataFrame:
    """Compute how much summing order rows overstates deduplicated item revenue, per month.

    The export repeats each item once per payment on its order and also contains duplicate rows.
    """
    row_values = orders.filter(col("order_id").isNotNull()).select(
        month_start(PURCHASED_AT).alias("purchase_month"), "total_order_value"
    )
    deduplicated_values = compute_order_totals(orders).select(
        month_start("purchased_at").alias("purchase_month"), "order_value"
    )
    excess_revenue = col("row_revenue") - col("item_revenue")
    return (
        row_values.unionByName(deduplicated_values, allowMissingColumns=True)
        .groupBy("purchase_month")
        .agg(
            sum_or_zero("total_order_value").alias("row_revenue"),
            sum_or_zero("order_value").alias("item_revenue"),
        )
        .withColumn("inflation", safe_divide(excess_revenue, col("item_revenue")))
    )


def _find_key_conflicts(
    orders: DataFrame, dimension: str, columns: Sequence[str]
) -> DataFrame:
    key = col(columns[0])
    return (
        orders.filter(key.isNotNull())
        .groupBy(*columns)
        .count()
        .groupBy(key.alias("key_value"))
        .agg(count("*").alias("variants"), F.sum("count").alias("delivered_rows"))
        .filter(col("variants") > 1)
        .select(lit(dimension).alias("dimension"), "*")
    )
