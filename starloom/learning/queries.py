"""Queries that train and apply the models on a directory of source tables."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from starloom.learning import anomalies, duration, forecast, lateness, segments, tariff
from starloom.plans.staged import read_clean_trips, read_delivered_orders
from starloom.schemas import RAW_TRIPS
from starloom.sources.tables import read_source

DURATION_CUTOFF = datetime(2024, 3, 1)
LATENESS_CUTOFF = datetime(2023, 10, 1)
FORECAST_START = date(2024, 3, 4)


def robust_fare_tariff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the base fare and the per-mile and per-minute rates from observed fares."""
    return tariff.build_tariff_table(read_clean_trips(spark, source_dir))


def trip_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster plausible trips into five segments by distance, fare and duration."""
    return segments.segment_trips(read_clean_trips(spark, source_dir))


def trip_duration_model(
    spark: SparkSession, source_dir: str, cutoff: datetime = DURATION_CUTOFF
) -> DataFrame:
    """Predict duration in minutes for trips from `cutoff` onward, training on earlier trips."""
    return duration.predict_durations(read_clean_trips(spark, source_dir), cutoff)


def late_delivery_model(
    spark: SparkSession, source_dir: str, cutoff: datetime = LATENESS_CUTOFF
) -> DataFrame:
    """Predict lateness probability for orders from `cutoff` onward, training on earlier orders."""
    return lateness.score_lateness(read_delivered_orders(spark, source_dir), cutoff)


def daily_order_forecast(
    spark: SparkSession, source_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Return forecast and actual daily orders per state for the four weeks from `start`."""
    return forecast.forecast_orders(read_delivered_orders(spark, source_dir), start)


def trip_anomaly_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each raw trip's anomaly score and its highest-scoring signal."""
    return anomalies.score_trips(read_source(spark, source_dir, RAW_TRIPS))
