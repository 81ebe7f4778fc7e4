"""Trip audits: rows dropped by validation, and the outliers and duplicates it does not catch."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, floor, lit, when

from starloom.functions.amounts import sum_or_zero
from starloom.functions.dates import MICROSECOND, MINUTE, epoch_micros
from starloom.operators.joins import skew_aware_join
from starloom.operators.proximity import cluster_by_proximity
from starloom.operators.quantiles import quantile, rank_histogram
from starloom.plans.trips import (
    LONG_TRIP_MILES,
    STRICT_MIN_DISTANCE,
    STRICT_MIN_FARE,
    load_date,
    is_valid_trip,
)
from starloom.storage.scratch import materialize


def compute_filter_funnel(raw_trips: DataFrame) -> DataFrame:
    """Count trips dropped by each validation rule and kept by each staging view, per load date."""
    is_clean = coalesce(is_valid_trip(), lit(False))

    def count_null_or_nonpositive(column: str) -> Column:
        return count("*") - count_if(col(column) > 0)

    return raw_trips.groupBy(load_date()).agg(
        count("*").alias("raw_rows"),
        count_null_or_nonpositive("passenger_count").alias("bad_passengers"),
        count_null_or_nonpositive("trip_distance").alias("bad_distance"),
        count_null_or_nonpositive("fare_amount").alias("bad_fare"),
        count_if(is_clean).alias("clean_rows"),
        count_if(is_valid_trip(STRICT_MIN_DISTANCE, STRICT_MIN_FARE)).alias(
            "strict_rows"
        ),
        count_if(is_clean & (col("trip_distance") > LONG_TRIP_MILES)).alias(
            "long_rows"
        ),
        sum_or_zero(when(~is_clean, col("total_amount"))).alias("dropped_amount"),
    )


def find_fare_outliers(trips: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Find trips whose fare is more than `iqr_multiplier` interquartile ranges below Q1 or above Q3.

    Quartiles are exact and computed per one-mile distance band.
    """
    banded_trips = trips.select(
        "trip_id", floor("trip_distance").cast("long").alias("mile_band"), "fare_amount"
    )
    histogram = banded_trips.groupBy("mile_band", "fare_amount").count()
    quartiles = (
        rank_histogram(histogram, ["mile_band"], "fare_amount")
        .groupBy("mile_band")
        .agg(
            quantile("fare_amount", 1, 4).alias("q1"),
            quantile("fare_amount", 3, 4).alias("q3"),
        )
    )
    fare = col("fare_amount")
    q1 = col("q1")
    q3 = col("q3")
    margin = (q3 - q1) * iqr_multiplier
    side = when(fare < q1 - margin, "low").when(fare > q3 + margin, "high")
    outliers = skew_aware_join(
        banded_trips, materialize(quartiles), ["mile_band"], "inner"
    ).filter(side.isNotNull())
    return outliers.select(*banded_trips.columns, q1, q3, side.alias("side"))


def find_duplicate_rides(
    raw_trips: DataFrame, time_tolerance: timedelta = MINUTE
) -> DataFrame:
    """Cluster near-duplicate trips that record the same ride under different IDs.

    Two trips match if their distance and total are equal and both their pickup and dropoff times
    agree within `time_tolerance`. Clusters are the connected components of these matches.
    """
    match_keys = ["trip_distance", "total_amount"]
    points = raw_trips.dropna(
        subset=[*match_keys, "pickup_datetime", "dropoff_datetime"]
    ).select(
        col("trip_id").alias("id"),
        *match_keys,
        epoch_micros(col("pickup_datetime")).alias("x"),
        epoch_micros(col("dropoff_datetime")).alias("y"),
    )
    clusters = cluster_by_proximity(points, match_keys, time_tolerance // MICROSECOND)
    return clusters.withColumnRenamed("id", "trip_id")
