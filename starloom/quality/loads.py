"""Load audits: source freshness, late-arriving trips and gaps in the load schedule."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    sequence,
    to_date,
    when,
)

from starloom.functions.amounts import zero_if_null
from starloom.functions.dates import SECOND, elapsed, timestamp_ntz_literal
from starloom.history.runs import RUN_COLUMN
from starloom.ingest.run_log import LOADED, SKIPPED
from starloom.operators.checks import FreshnessLimits
from starloom.plans.trips import load_date, pickup_date

TRIP_FRESHNESS_LIMITS = FreshnessLimits()

# Loads are daily, so a trip is due the day after its pickup.
LOAD_SLA_DAYS = 1


def freshness(
    raw_df: DataFrame, now: datetime, limits: FreshnessLimits = TRIP_FRESHNESS_LIMITS
) -> DataFrame:
    """Return one row with the latest load time, its age at `now` and a `pass`/`warn`/`error` status."""
    return raw_df.agg(_max_loaded_at()).select(
        *_freshness_columns(timestamp_ntz_literal(now), limits)
    )


def check_freshness_per_run(
    extracts: DataFrame,
    runs: DataFrame,
    limits: FreshnessLimits = TRIP_FRESHNESS_LIMITS,
) -> DataFrame:
    """Check the table's freshness as of each build run's start time."""
    latest_loads = extracts.groupBy(RUN_COLUMN).agg(_max_loaded_at())
    return runs.join(latest_loads, RUN_COLUMN, "left").select(
        RUN_COLUMN, *_freshness_columns(col("started_at"), limits)
    )


def summarize_late_arrivals(raw_trips: DataFrame) -> DataFrame:
    """Count late-arriving trips and the pickup dates they affect, per load date."""
    lag_days = datediff("load_date", "pickup_date")
    trip_count = col("count")
    is_late = lag_days > LOAD_SLA_DAYS
    return (
        raw_trips.dropna(subset=["pickup_datetime", "loaded_at"])
        .groupBy(load_date(), pickup_date())
        .count()
        .groupBy("load_date")
        .agg(
            F.sum(trip_count).alias("total_trips"),
            F.sum(when(is_late, trip_count).otherwise(0)).alias("late_trips"),
            F.sum(when(lag_days < 0, trip_count).otherwise(0)).alias("future_trips"),
            count_if(is_late).alias("reopened_dates"),
            F.max(lag_days).alias("max_lag_days"),
        )
    )


def missed_load_days(run_log: DataFrame, raw_trips: DataFrame) -> DataFrame:
    """Find date ranges with no successful load and count the trips due in each."""
    daily_runs = run_log.groupBy(col("run_date").alias("day")).agg(
        count_if(col("status") == LOADED).alias("loads"),
        count_if(col("status") == SKIPPED).alias("skips"),
    )
    calendar = run_log.agg(
        sequence(F.min("run_date"), F.max("run_date")).alias("days")
    ).select(explode("days").alias("day"))
    trips_due = raw_trips.groupBy(
        date_add(to_date("pickup_datetime"), LOAD_SLA_DAYS).alias("day")
    ).count()
    # Gaps and islands: days in the same gap share a cumulative load count. With one row per
    # calendar day, the unpartitioned window stays small regardless of table size.
    cumulative_loads = F.sum(zero_if_null("loads")).over(Window.orderBy("day"))
    return (
        calendar.join(daily_runs, "day", "left")
        .withColumn("stretch", cumulative_loads)
        .filter(zero_if_null("loads") == 0)
        .join(trips_due, "day", "left")
        .groupBy("stretch")
        .agg(
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            count("*").cast("int").alias("missed_days"),
            zero_if_null(F.sum("skips")).alias("skipped_runs"),
            zero_if_null(F.sum("count")).alias("waiting_trips"),
        )
        .drop("stretch")
    )


def _max_loaded_at() -> Column:
    return F.max("loaded_at").alias("newest_loaded_at")


def _freshness_columns(now: Column, limits: FreshnessLimits) -> list[Column]:
    latest_loaded_at = col("newest_loaded_at")
    return [
        latest_loaded_at,
        elapsed(latest_loaded_at, now, SECOND).alias("age_seconds"),
        limits.status(now - latest_loaded_at).alias("status"),
    ]
