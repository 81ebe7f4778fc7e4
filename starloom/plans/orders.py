"""E-commerce order models. Parameters named `orders_df` expect delivered order rows.

The export has one row per order, item and payment, so prices and payments repeat across rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    when,
)

from starloom.functions.amounts import zero_if_null, order_value, total, sum_or_zero
from starloom.functions.keys import date_key
from starloom.operators.checks import find_duplicates
from starloom.plans.calendar import date_dimension
from starloom.storage.scratch import materialize

CATEGORY = "product_category_name_english"
PURCHASED_AT = "order_purchase_timestamp"
CUSTOMER_COLUMNS = ["customer_id", "customer_city", "customer_state"]
PRODUCT_COLUMNS = ["product_id", CATEGORY]

_ITEM_COLUMNS = ["item_no", "product_id", "price", "freight_value"]
_PAYMENT_COLUMNS = ["payment_no", "payment_type", "payment_value"]


def delivered_orders(raw_df: DataFrame) -> DataFrame:
    """Filter to delivered rows with a payment, keeping all columns and adding the order value."""
    paid_df = raw_df.filter(
        (col("order_status") == "delivered") & col("payment_value").isNotNull()
    )
    return paid_df.withColumn("total_order_value", item_value())


def item_value() -> Column:
    """Return price plus freight for an order row."""
    return order_value(col("price"), col("freight_value"))


def build_customer_dimension(orders_df: DataFrame) -> DataFrame:
    """Return distinct customer and location pairs. A customer who moved has multiple rows."""
    return orders_df.select(*CUSTOMER_COLUMNS).distinct()


def build_product_dimension(orders_df: DataFrame) -> DataFrame:
    """Return distinct product and category pairs."""
    return orders_df.select(*PRODUCT_COLUMNS).distinct()


def build_order_date_dimension(orders_df: DataFrame) -> DataFrame:
    """Build the date dimension from order purchase dates."""
    return date_dimension(orders_df, PURCHASED_AT).drop("day_of_week")


def order_fact(
    orders_df: DataFrame, customers_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Build the order fact, repeating each order row per matching customer and product row.

    The dimensions add no columns, so only their duplicate keys affect the result. These are rare,
    and as long as they fit in a broadcast, the order rows are never shuffled. Otherwise, each
    join shuffles both sides and adaptive query execution splits the skewed keys.
    """
    fact_df = orders_df.select(
        "order_id",
        "customer_id",
        "product_id",
        date_key(PURCHASED_AT).alias("date_id"),
        "payment_type",
        "payment_value",
        "price",
        "freight_value",
        "total_order_value",
        "review_score",
        "is_late_delivery",
    )
    return _fan_out_by_dimension(
        _fan_out_by_dimension(fact_df, customers_df, "customer_id"),
        products_df,
        "product_id",
    )


def compute_order_totals(orders_df: DataFrame) -> DataFrame:
    """Aggregate to one row per order, counting each distinct item and payment once.

    `order_value` sums items whose price and freight are both non-null, while `due_value` sums all
    non-null amounts. Items and payments are deduplicated in a single scan, without collecting
    all of an order's rows in one task.
    """
    deduplicated_df = (
        orders_df.filter(col("order_id").isNotNull())
        .groupingSets(
            [["order_id", *_ITEM_COLUMNS], ["order_id", *_PAYMENT_COLUMNS]],
            "order_id",
            *_ITEM_COLUMNS,
            *_PAYMENT_COLUMNS,
        )
        .agg(*_order_header_aggregates(PURCHASED_AT))
    )
    is_item = col("item_no").isNotNull()
    amount_due = zero_if_null("price") + zero_if_null("freight_value")
    return deduplicated_df.groupBy("order_id").agg(
        *_order_header_aggregates("purchased_at"),
        count("item_no").alias("item_count"),
        count("payment_value").alias("payment_count"),
        total(when(is_item, item_value())).alias("order_value"),
        sum_or_zero(when(is_item, amount_due)).alias("due_value"),
        total("payment_value").alias("paid_value"),
    )


def build_order_grain_fact(orders_df: DataFrame) -> DataFrame:
    """Build a fact table with one row per order, which can be summed without double counting."""
    return compute_order_totals(orders_df).select(
        "order_id",
        "customer_id",
        "purchased_at",
        "item_count",
        "payment_count",
        "order_value",
        "paid_value",
        "is_late_delivery",
    )


def _order_header_aggregates(purchased_at_col: str) -> list[Column]:
    return [
        F.min("customer_id").alias("customer_id"),
        F.min(purchased_at_col).alias("purchased_at"),
        bool_or("is_late_delivery").alias("is_late_delivery"),
    ]


def _fan_out_by_dimension(
    fact_df: DataFrame, dimension_df: DataFrame, join_key: str
) -> DataFrame:
    joined_df = fact_df.join(
        materialize(find_duplicates(dimension_df, join_key)), join_key, "left"
    )
    copy_indices = sequence(lit(1), coalesce("occurrences", lit(1)))
    return joined_df.withColumn("_copy", explode(copy_indices)).select(*fact_df.columns)
