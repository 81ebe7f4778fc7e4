"""Customer reports: cohort retention, revenue ranking and distinct customer counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    months_between,
    xxhash64,
)

from starloom.functions.amounts import safe_divide, sum_or_zero
from starloom.functions.dates import month_start
from starloom.operators.windows import SlicedWindow, group_sum, row_number, running_sum
from starloom.plans.orders import PURCHASED_AT
from starloom.reports.sales import order_count

# 2^13 HyperLogLog registers give a standard error of about 1.2%.
REACH_SKETCH_BITS = 13


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly active customers and retention for each first-purchase-month cohort."""
    customer_months = (
        orders.dropna(subset=["customer_id", PURCHASED_AT])
        .select("customer_id", month_start(PURCHASED_AT).alias("month"))
        .distinct()
    )
    # In both windows, each partition has at most one row per calendar month.
    cohort_month = F.min("month").over(Window.partitionBy("customer_id"))
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    return (
        customer_months.withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", months_since)
        .agg(count("*").alias("active_customers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn(
            "retention", safe_divide(col("active_customers"), col("cohort_size"))
        )
    )


def rank_customers_by_revenue(orders: DataFrame) -> DataFrame:
    """Rank customers by descending revenue and compute the cumulative revenue share."""
    revenue = col("revenue")
    customer_totals = (
        orders.filter(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            order_count(),
            sum_or_zero("total_order_value").alias("revenue"),
            F.max(PURCHASED_AT).alias("last_purchase_at"),
        )
    )
    ranked = SlicedWindow([], ["negated_revenue", "customer_id"]).over(
        customer_totals.withColumn("negated_revenue", -revenue),
        revenue_rank=row_number(),
        revenue_so_far=running_sum(revenue),
        all_revenue=group_sum(revenue),
    )
    cumulative_share = safe_divide(col("revenue_so_far"), col("all_revenue")).alias(
        "cumulative_share"
    )
    return ranked.select(*customer_totals.columns, "revenue_rank", cumulative_share)


def estimate_distinct_customers(orders: DataFrame) -> DataFrame:
    """Estimate distinct customers by state and month, with subtotals.

    HyperLogLog sketches are built once at the finest grain and merged to produce the subtotals.
    """
    # Hash the IDs first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("customer_id"), REACH_SKETCH_BITS)
    grain = lit(["state_month", "state", "month", "all"])[grouping_id().cast("int")]
    return (
        orders.filter(col("customer_id").isNotNull())
        .groupBy("customer_state", month_start(PURCHASED_AT).alias("purchase_month"))
        .agg(sketch.alias("sketch"))
        .cube("customer_state", "purchase_month")
        .agg(
            grain.alias("grain"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_customers"),
        )
        .select("grain", "customer_state", "purchase_month", "approx_customers")
    )
