"""Streaming jobs for raw trips and trip table extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    lead,
    lit,
    struct,
    when,
    window,
)

from starloom.functions.amounts import total
from starloom.functions.dates import MICROSECOND, SECOND, elapsed
from starloom.history.incremental import fact_rows
from starloom.history.runs import RUN_COLUMN
from starloom.history.snapshots import snapshot_extracts
from starloom.operators.checks import FreshnessLimits, any_negative
from starloom.operators.increments import rows_to_upsert
from starloom.operators.joins import prefilter_by_keys
from starloom.plans import trips
from starloom.quality.loads import TRIP_FRESHNESS_LIMITS
from starloom.storage.keyed import KeyedTable
from starloom.storage.scratch import materialize
from starloom.storage.table import Batch
from starloom.storage.warehouse import Warehouse
from starloom.streaming.job import StreamJob, create_aggregate_job

# No batch job writes to these tables, so streaming and batch jobs can share a warehouse.
DAILY_REVENUE = "live_daily_revenue"
TRIP_HISTORY = "snapshots/live_trip_history"
TRIP_WINDOWS = "trip_windows"
LATEST_TRIP_FACT = "latest_trip_fact"
ACCEPTED_TRIPS = "accepted_trips"
QUARANTINED_TRIPS = "quarantined_trips"
FRESHNESS_BREACHES = "freshness_breaches"

ACCEPTED = "accepted"


def daily_revenue_job(warehouse: Warehouse, raw: DataFrame) -> StreamJob:
    """Create a job that maintains the daily revenue table, including all late-arriving trips."""
    revenue_df = trips.daily_revenue(trips.clean_trips(raw))
    return create_aggregate_job(warehouse, DAILY_REVENUE, revenue_df, "pickup_date")


def windows_job(
    warehouse: Warehouse,
    raw: DataFrame,
    length: str = "60 minutes",
    slide: str = "15 minutes",
) -> StreamJob:
    """Create a job that maintains trip counts and revenue per sliding window of pickup time."""
    windows_df = (
        trips.clean_trips(raw)
        .groupBy(window("pickup_datetime", length, slide))
        .agg(
            count("*").alias("total_trips"),
            total("total_amount").alias("total_revenue"),
        )
        .select(
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "total_trips",
            "total_revenue",
        )
    )
    return create_aggregate_job(warehouse, TRIP_WINDOWS, windows_df, "window_start")


def quality_job(warehouse: Warehouse, raw: DataFrame) -> StreamJob:
    """Create a job that accepts each trip, or quarantines it with the first rule it fails."""
    outcome = (
        when(~coalesce(trips.is_valid_trip(), lit(False)), "invalid")
        .when(any_negative(["tip_amount", "total_amount"]), "negative_amount")
        .when(col("pickup_datetime").isNull(), "null_pickup")
        .otherwise(ACCEPTED)
    )
    is_accepted = col("outcome") == ACCEPTED

    def route_trips(batch_df: DataFrame, batch: Batch) -> None:
        warehouse.table(ACCEPTED_TRIPS).append(
            batch_df.filter(is_accepted).drop("outcome"), batch
        )
        warehouse.table(QUARANTINED_TRIPS).append(batch_df.filter(~is_accepted), batch)

    return StreamJob(
        warehouse, "trip_quality", raw.withColumn("outcome", outcome), route_trips
    )


def count_quality_outcomes(warehouse: Warehouse) -> DataFrame:
    """Count the trips written by the quality job, by load date and outcome."""
    accepted_df = warehouse.read(ACCEPTED_TRIPS).withColumn("outcome", lit(ACCEPTED))
    return (
        accepted_df.unionByName(warehouse.read(QUARANTINED_TRIPS))
        .groupBy(trips.load_date(), "outcome")
        .agg(count("*").alias("total_trips"))
    )


def freshness_job(
    warehouse: Warehouse,
    raw: DataFrame,
    limits: FreshnessLimits = TRIP_FRESHNESS_LIMITS,
) -> StreamJob:
    """Create a job that tracks the gaps between loads that exceed the freshness limits.

    No such gap fits inside a tumbling window as long as the warning limit. The state therefore
    holds only each window's first and last load (four rows a day); late rows can still split a gap.
    """
    load_window = window(
        "loaded_at", f"{limits.warn_after // MICROSECOND} microseconds"
    )
    windows_df = raw.groupBy(load_window).agg(
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    last_load = col("last_loaded_at")
    next_load = col("next_loaded_at")

    def write_breaches(batch_df: DataFrame, _: Batch) -> None:
        gaps_df = batch_df.select(
            last_load,
            lead("first_loaded_at")
            .over(Window.orderBy(last_load))
            .alias("next_loaded_at"),
        ).withColumns(
            {
                "gap_seconds": elapsed(last_load, next_load, SECOND),
                "status": limits.status(next_load - last_load),
            }
        )
        breaches_df = gaps_df.filter(next_load.isNotNull() & (col("status") != "pass"))
        warehouse.table(FRESHNESS_BREACHES).replace(breaches_df)

    return StreamJob(
        warehouse, FRESHNESS_BREACHES, windows_df, write_breaches, "complete"
    )


def upsert_job(warehouse: Warehouse, extracts: DataFrame) -> StreamJob:
    """Create a job that upserts each trip's latest valid row, breaking ties by earliest run.

    Load times are compared per trip, so unlike the incremental fact table this drops no late rows.
    """
    fact_table = KeyedTable(warehouse.table(LATEST_TRIP_FACT), ["trip_id"])
    recency = struct("loaded_at", bitwise_not(RUN_COLUMN).alias("reversed_run"))

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        batch_df = materialize(batch_df)
        existing_df = prefilter_by_keys(
            fact_table.near(batch_df), batch_df, fact_table.keys
        )
        fact_table.upsert(
            rows_to_upsert(batch_df, existing_df, fact_table.keys, recency), batch=batch
        )

    return StreamJob(
        warehouse, LATEST_TRIP_FACT, fact_rows(extracts, RUN_COLUMN), upsert_batch
    )


def history_job(warehouse: Warehouse, extracts: DataFrame) -> StreamJob:
    """Create the SCD Type 2 trip history job. Runs must arrive in order, any number per batch."""

    def snapshot_batch(batch_df: DataFrame, batch: Batch) -> None:
        snapshot_extracts(warehouse.table(TRIP_HISTORY), materialize(batch_df), batch)

    return StreamJob(warehouse, "trip_history", extracts, snapshot_batch)
