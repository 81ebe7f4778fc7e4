"""Taxi trip models. `trips_df` parameters expect clean trips; `raw_df` is the raw table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc_nulls_first, to_date

from starloom.functions.amounts import safe_divide, rounded_mean, tip_percentage, total
from starloom.functions.dates import duration_hours
from starloom.functions.keys import date_key
from starloom.plans.calendar import date_dimension
from starloom.schemas import RAW_TRIPS

STRICT_MIN_DISTANCE = 1
STRICT_MIN_FARE = 5
LONG_TRIP_MILES = 10

# Trip attributes: all raw columns except the key and the load timestamp.
TRIP_VALUE_COLUMNS = [
    name for name in RAW_TRIPS.columns if name not in ("trip_id", "loaded_at")
]


def is_valid_trip(min_distance: float = 0, min_fare: float = 0) -> Column:
    """Check that a trip has passengers and exceeds the distance and fare thresholds. Nulls fail."""
    return (
        (col("passenger_count") > 0)
        & (col("trip_distance") > min_distance)
        & (col("fare_amount") > min_fare)
    )


def pickup_date() -> Column:
    """Return the pickup date, which is used as the trip's reporting date."""
    return to_date("pickup_datetime").alias("pickup_date")


def load_date() -> Column:
    """Return the date a trip was loaded into the warehouse or last corrected."""
    return to_date("loaded_at").alias("load_date")


def trip_tip_percentage() -> Column:
    """Return the tip percentage as a double, as exposed in staging views and fact tables."""
    return _exact_tip_percentage().cast("double").alias("tip_percentage")


def clean_trips(
    raw_df: DataFrame, min_distance: float = 0, min_fare: float = 0
) -> DataFrame:
    """Return valid trips with their tip percentage. Negative tips and null timestamps are kept."""
    valid_df = raw_df.filter(is_valid_trip(min_distance, min_fare))
    return valid_df.select(
        "trip_id", *TRIP_VALUE_COLUMNS, trip_tip_percentage(), "loaded_at"
    )


def stage_trips_with_hours(raw_df: DataFrame, fractional: bool = False) -> DataFrame:
    """Return every trip, valid or not, with its duration in hours and its tip percentage."""
    hours = duration_hours(col("trip_duration_min"), fractional).alias(
        "trip_duration_hour"
    )
    return raw_df.select(
        "trip_id", *TRIP_VALUE_COLUMNS, hours, trip_tip_percentage(), "loaded_at"
    )


def filter_long_trips(
    trips_df: DataFrame, min_distance: float = LONG_TRIP_MILES
) -> DataFrame:
    """Return trips strictly longer than `min_distance` miles."""
    return trips_df.filter(col("trip_distance") > min_distance)


def daily_revenue(trips_df: DataFrame) -> DataFrame:
    """Compute trip count, revenue, mean distance and mean tip percentage per pickup date.

    Supports both batch and streaming DataFrames.
    """
    return trips_df.groupBy(pickup_date()).agg(
        count("*").alias("total_trips"),
        total("total_amount").alias("total_revenue"),
        rounded_mean("trip_distance").alias("avg_trip_distance"),
        rounded_mean(_exact_tip_percentage()).alias("avg_tip_percentage"),
    )


def compute_long_trip_revenue(trips_df: DataFrame) -> DataFrame:
    """Compute long-trip count, fares (without tips and tolls) and mean distance per pickup date."""
    return (
        filter_long_trips(trips_df)
        .groupBy(pickup_date())
        .agg(
            count("*").alias("total_long_trips"),
            total("fare_amount").alias("long_trip_revenue"),
            safe_divide(F.sum("trip_distance"), count("*")).alias("avg_distance"),
        )
    )


def sort_by_date_desc(daily_df: DataFrame) -> DataFrame:
    """Sort by pickup date descending, with nulls first."""
    return daily_df.orderBy(desc_nulls_first("pickup_date"))


def build_trip_date_dimension(trips_df: DataFrame) -> DataFrame:
    """Build the date dimension from trip pickup dates."""
    return date_dimension(trips_df, "pickup_datetime")


def build_location_dimension(zones_df: DataFrame) -> DataFrame:
    """Build the location dimension from the taxi zones, keyed by `location_id`."""
    return zones_df.select(col("zone_id").alias("location_id"), "zone_name", "borough")


def build_trip_fact(trips_df: DataFrame) -> DataFrame:
    """Build one fact row per trip. The date key is a hash of the date, so no join is needed."""
    date_id = date_key("pickup_datetime").alias("date_id")
    return trips_df.select("trip_id", date_id, *TRIP_VALUE_COLUMNS, "tip_percentage")


def _exact_tip_percentage() -> Column:
    return tip_percentage(col("tip_amount"), col("fare_amount"))
