"""Tests for the incremental fact table and SCD Type 2 history tables across successive runs."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, explode, lit, sequence, when

from starloom.functions.dates import timestamp_ntz_literal
from starloom.history import snapshots
from starloom.schemas import RAW_TRIPS
from tests.support.comparing import collect_sorted_rows
from tests.support.rows import parse_timestamp, make_source_df, trip
from tests.support.stopping import stopped_before_changing

T1 = parse_timestamp("2024-03-10 01:30")
T2 = parse_timestamp("2024-03-10 02:30:00.5")
T3 = parse_timestamp("2024-03-10 03:10")

# trip_id -> (fare, loaded_at). Between runs, 1 is corrected, 2 is updated without a new loaded_at,
# 3 is deleted, 4 is inserted, 5 arrives late and 6 becomes invalid.
FIRST_RUN = {1: (10, T1), 2: (20, T2), 3: (30, T1), 6: (60, T1)}
SECOND_RUN = {1: (11, T3), 2: (21, T2), 4: (40, T3), 5: (50, T2), 6: (0, T3)}


@pytest.fixture
def state(spark):
    def make_trips_df(trips):
        rows = [
            trip(n, fare_amount=fare, loaded_at=ts) for n, (fare, ts) in trips.items()
        ]
        return make_source_df(spark, RAW_TRIPS, rows).coalesce(1)

    return make_trips_df


def list_data_files(warehouse):
    return set(Path(warehouse.location).rglob("*.parquet"))


def test_snapshot_creates_versions_by_load_time_and_is_idempotent(warehouse, state):
    snapshots.snapshot_trips(warehouse, state(FIRST_RUN | {7: (70, None)}))
    second_run_df = state(SECOND_RUN | {7: (71, T3)})
    with stopped_before_changing(snapshots.TRIP_HISTORY):
        snapshots.snapshot_trips(warehouse, second_run_df)
    assert (
        collect_sorted_rows(warehouse.read(snapshots.TRIP_HISTORY), "valid_to")
        == [(None,)] * 5
    )
    for _ in range(2):
        snapshots.snapshot_trips(warehouse, second_run_df)
    history_df = warehouse.read(snapshots.TRIP_HISTORY)
    assert collect_sorted_rows(
        history_df, "trip_id", "valid_from", "valid_to", "fare_amount"
    ) == [
        (1, T1, T3, 10),
        (1, T3, None, 11),
        (2, T2, None, 20),
        (3, T1, None, 30),
        (4, T3, None, 40),
        (5, T2, None, 50),
        (6, T1, T3, 60),
        (6, T3, None, 0),
        (7, None, None, 70),
    ]


def test_schema_evolution_adds_column_without_creating_versions(warehouse, state):
    snapshots.snapshot_trips(
        warehouse, state({1: (10, T1), 2: (20, T1)}).drop("total_amount")
    )
    assert "total_amount" not in warehouse.read(snapshots.TRIP_HISTORY).columns
    snapshots.snapshot_trips(warehouse, state({1: (10, T1), 2: (20, T2)}))
    history_df = warehouse.read(snapshots.TRIP_HISTORY).select(
        "trip_id", "valid_from", "total_amount"
    )
    assert collect_sorted_rows(history_df) == [
        (1, T1, None),
        (2, T1, None),
        (2, T2, 22),
    ]


@pytest.mark.parametrize(
    "snapshot",
    [
        snapshots.snapshot_trips,
        lambda wh, df: snapshots.snapshot_trip_values(wh, df, 1),
    ],
)
def test_snapshot_rejects_duplicate_source_keys(spark, warehouse, snapshot):
    with pytest.raises(Exception, match="trip_id 1 occurs more than once"):
        snapshot(
            warehouse,
            make_source_df(spark, RAW_TRIPS, [trip(1), trip(1, fare_amount=5)]),
        )


def test_value_history_tracks_value_changes_and_deletes_and_ignores_old_runs(
    warehouse, state
):
    runs = {
        1: {1: (10, T1), 2: (20, T1)},
        5: {1: (11, T1)},
        6: {1: (11, T3), 2: (20, T1)},
    }
    for run_no in [1, 5, 6, 6, 1]:
        snapshots.snapshot_trip_values(warehouse, state(runs[run_no]), run_no)
    history_df = warehouse.read(snapshots.TRIP_VALUE_HISTORY)
    assert collect_sorted_rows(
        history_df, "trip_id", "from_run", "to_run", "end_reason", "fare_amount"
    ) == [
        (1, 1, 5, "changed", 10),
        (1, 5, None, None, 11),
        (2, 1, 5, "deleted", 20),
        (2, 6, None, None, 20),
    ]


@pytest.mark.parametrize(
    ("name", "run", "versions"),
    [
        (
            snapshots.TRIP_HISTORY,
            lambda wh, df, _: snapshots.snapshot_trips(wh, df),
            100,
        ),
        (snapshots.TRIP_VALUE_HISTORY, snapshots.snapshot_trip_values, 100),
    ],
)
def test_small_update_rewrites_one_key_range_and_no_closed_versions(
    spark, warehouse, state, name, run, versions
):
    def make_corrected_df(fare, loaded_at):
        trip_ids = explode(sequence(lit(0).cast("long"), lit(299_999)))
        is_corrected = col("trip_id").between(1000, 1049)
        updates = {
            "fare_amount": when(is_corrected, fare).otherwise(col("fare_amount")),
            "loaded_at": when(is_corrected, timestamp_ntz_literal(loaded_at)).otherwise(
                col("loaded_at")
            ),
        }
        return state({0: (10, T1)}).withColumn("trip_id", trip_ids).withColumns(updates)

    run(warehouse, make_corrected_df(10, T1), 1)
    run(warehouse, make_corrected_df(11, T2), 2)
    files_before_update = set(warehouse.read(name).inputFiles())
    run(warehouse, make_corrected_df(12, T3), 3)
    replaced_files = files_before_update - set(warehouse.read(name).inputFiles())
    assert len({Path(file).parent for file in replaced_files}) == 1
    assert 50_000 < spark.read.parquet(*replaced_files).count() < 100_000
    assert warehouse.read(name).count() == 300_000 + versions
    assert warehouse.read(name).filter("fare_amount = 12").count() == 50

    files_before_rerun = list_data_files(warehouse)
    run(warehouse, make_corrected_df(12, T3), 4)
    assert list_data_files(warehouse) == files_before_rerun
