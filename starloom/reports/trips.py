"""Revenue and demand metrics for clean trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_if,
    date_add,
    explode,
    grouping_id,
    hour,
    lit,
    min_by,
    month,
    percentile_approx,
    struct,
    to_date,
    when,
    year,
)

from starloom.functions.amounts import safe_divide, total, sum_or_zero
from starloom.functions.dates import day_of_week, is_weekend, month_start
from starloom.operators.quantiles import median, rank_histogram
from starloom.operators.windows import SlicedWindow, running_sum
from starloom.plans.trips import pickup_date

QUANTILE_MEASURES = ["fare_amount", "trip_distance", "tip_amount", "trip_duration_min"]
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def compute_rolling_revenue(trips: DataFrame) -> DataFrame:
    """Compute daily revenue with its rolling 7-day total, month-to-date total and 7-day lag."""
    daily_totals = (
        trips.filter(col("pickup_datetime").isNotNull())
        .groupBy(pickup_date())
        .agg(sum_or_zero("total_amount").alias("revenue"))
    )
    # Explode each day across the next seven calendar days so missing dates cannot widen the window.
    day_offset = col("age")
    revenue = col("revenue")
    month_to_date_window = Window.partitionBy(month_start("pickup_date")).orderBy(
        "pickup_date"
    )
    return (
        daily_totals.withColumn("age", explode(lit(list(range(8)))))
        .groupBy(date_add("pickup_date", day_offset).alias("pickup_date"))
        .agg(
            total(when(day_offset == 0, revenue)).alias("total_revenue"),
            total(when(day_offset < 7, revenue)).alias("revenue_7d"),
            total(when(day_offset == 7, revenue)).alias("revenue_week_before"),
        )
        .filter(col("total_revenue").isNotNull())
        .select(
            "pickup_date",
            "total_revenue",
            "revenue_7d",
            F.sum("total_revenue").over(month_to_date_window).alias("month_to_date"),
            "revenue_week_before",
        )
    )


def compute_calendar_rollup(trips: DataFrame) -> DataFrame:
    """Roll up trip count, revenue and exact median fare by year, month and weekend flag, with a grand total."""
    levels = ["year", "month", "is_weekend"]
    pickup = col("pickup_datetime")
    totals_by_fare = trips.groupBy(
        year(pickup).alias("year"),
        month(pickup).alias("month"),
        when(pickup.isNotNull(), is_weekend(pickup)).alias("is_weekend"),
        "fare_amount",
    ).agg(count("*").alias("count"), F.sum("total_amount").alias("revenue"))
    grain = lit(["day_type", "month", "year", "all"])[bit_count(grouping_id())]
    histogram = totals_by_fare.groupingSets(
        [[*levels[:depth], "fare_amount"] for depth in range(len(levels) + 1)],
        *levels,
        "fare_amount",
    ).agg(
        grain.alias("grain"),
        F.sum("count").alias("count"),
        F.sum("revenue").alias("revenue"),
    )
    return (
        rank_histogram(histogram, ["grain", *levels], "fare_amount")
        .groupBy("grain", *levels)
        .agg(
            F.sum("count").alias("total_trips"),
            total("revenue").alias("total_revenue"),
            median("fare_amount").alias("median_fare"),
        )
    )


def compute_hourly_demand(trips: DataFrame) -> DataFrame:
    """Compute trip count, passengers, tip rate and average speed by pickup day of week and hour."""
    has_tip_amount = col("tip_amount").isNotNull()
    has_duration = col("trip_duration_min") > 0
    fares_with_known_tip = F.sum(when(has_tip_amount, col("fare_amount")))
    miles_with_duration = F.sum(when(has_duration, col("trip_distance")))
    total_minutes = F.sum(when(has_duration, col("trip_duration_min")))
    return (
        trips.filter(col("pickup_datetime").isNotNull())
        .groupBy(
            day_of_week("pickup_datetime").alias("day_of_week"),
            hour("pickup_datetime").alias("pickup_hour"),
        )
        .agg(
            count("*").alias("total_trips"),
            F.sum("passenger_count").alias("passengers"),
            safe_divide(F.sum("tip_amount"), fares_with_known_tip).alias("tip_rate"),
            safe_divide(miles_with_duration * 60, total_minutes).alias("avg_mph"),
        )
    )


def compute_peak_concurrency(trips: DataFrame) -> DataFrame:
    """Compute each day's peak concurrent trips, measured at pickups, and when it was first reached.

    Uses a sweep line: concurrency is a running sum of +1 per pickup and -1 per dropoff.
    """
    is_pickup = col("event") == "pickup_datetime"
    event_counts = (
        trips.filter(col("dropoff_datetime") > col("pickup_datetime"))
        .unpivot([], ["pickup_datetime", "dropoff_datetime"], "event", "instant")
        .groupBy("instant")
        .agg(
            count_if(is_pickup).alias("pickups"), count_if(~is_pickup).alias("dropoffs")
        )
    )
    net_change = col("pickups") - col("dropoffs")
    return (
        SlicedWindow([], ["instant"])
        .over(event_counts, under_way=running_sum(net_change))
        .filter(col("pickups") > 0)
        .groupBy(to_date("instant").alias("pickup_date"))
        .agg(
            F.max("under_way").alias("peak_trips"),
            min_by("instant", struct(-col("under_way"), "instant")).alias("peak_at"),
        )
    )


def estimate_monthly_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate the monthly median, 90th and 99th percentiles of fare, distance, tip and duration."""
    estimates = percentile_approx("value", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        trips.select(
            month_start("pickup_datetime").alias("pickup_month"),
            *[col(measure).cast("double") for measure in QUANTILE_MEASURES],
        )
        .unpivot("pickup_month", QUANTILE_MEASURES, "measure", "value")
        .filter(col("value").isNotNull())
        .groupBy("pickup_month", "measure")
        .agg(
            count("*").alias("value_count"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )
