"""Query entry points that run the reports on a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.sketches import find_frequent_values
from starloom.plans.staged import read_clean_trips, read_delivered_orders
from starloom.reports import customers, products, sales, trips


def revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order count and revenue per product category."""
    return sales.compute_revenue_by_category(read_delivered_orders(spark, source_dir))


def performance_by_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order count, revenue and mean review score per customer state and city."""
    return sales.compute_performance_by_location(
        read_delivered_orders(spark, source_dir)
    )


def payment_type_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return payment count, order count and amount paid per month and payment type."""
    return sales.compute_payment_mix(read_delivered_orders(spark, source_dir))


def daily_order_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order count and revenue per purchase date."""
    return sales.compute_daily_trend(read_delivered_orders(spark, source_dir))


def monthly_order_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly order count, revenue and month-over-month revenue growth."""
    return sales.compute_monthly_trend(read_delivered_orders(spark, source_dir))


def late_delivery_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the late delivery rate overall and by state, category and month."""
    return sales.compute_late_delivery_rate(read_delivered_orders(spark, source_dir))


def review_by_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize review scores for late and on-time deliveries in each category."""
    return sales.summarize_reviews_by_lateness(read_delivered_orders(spark, source_dir))


def order_revenue_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order count, customer count and revenue by state, category and year, with all subtotals."""
    return sales.compute_revenue_cube(read_delivered_orders(spark, source_dir))


def top_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top ten products by revenue in each category."""
    return products.get_top_products_per_category(
        read_delivered_orders(spark, source_dir)
    )


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return co-purchased product pairs and their lift."""
    return products.find_copurchased_pairs(read_delivered_orders(spark, source_dir))


def product_families(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster products into families connected by frequent co-purchases."""
    return products.cluster_product_families(read_delivered_orders(spark, source_dir))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly customer retention for each first-purchase-month cohort."""
    return customers.compute_cohort_retention(read_delivered_orders(spark, source_dir))


def customer_value_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank all customers by revenue and compute the cumulative revenue share."""
    return customers.rank_customers_by_revenue(read_delivered_orders(spark, source_dir))


def approx_customer_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct customers by state and month, with subtotals."""
    return customers.estimate_distinct_customers(
        read_delivered_orders(spark, source_dir)
    )


def approx_frequent_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find product and customer IDs in more than 0.5% of order rows, with estimated counts."""
    orders = read_delivered_orders(spark, source_dir)
    return find_frequent_values(
        orders, ["product_id", "customer_id"], min_share=0.005, tolerance=0.001
    )


def daily_revenue_rolling(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return daily trip revenue with its rolling 7-day total, month-to-date total and 7-day lag."""
    return trips.compute_rolling_revenue(read_clean_trips(spark, source_dir))


def trip_calendar_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up trip count, revenue and median fare by year, month and weekend flag, with a grand total."""
    return trips.compute_calendar_rollup(read_clean_trips(spark, source_dir))


def hourly_demand_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return demand, tip rate and average speed by pickup day of week and hour."""
    return trips.compute_hourly_demand(read_clean_trips(spark, source_dir))


def peak_concurrent_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the peak number of concurrent trips per day, which is the fleet size required."""
    return trips.compute_peak_concurrency(read_clean_trips(spark, source_dir))


def approx_trip_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate monthly medians and tail percentiles of fare, distance, tip and duration."""
    return trips.estimate_monthly_quantiles(read_clean_trips(spark, source_dir))
