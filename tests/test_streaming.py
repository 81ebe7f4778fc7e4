"""Tests that streaming matches batch results regardless of arrival order, batching or restarts."""

from __future__ import annotations

import os
import shutil
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starloom.definitions import load_sql_definition
from starloom.operators.checks import SizeRule
from starloom.schemas import RAW_ORDERS, RAW_TRIPS, TRIP_EXTRACTS
from starloom.sources.tables import stream_source
from starloom.streaming import orders, queries, trips
from starloom.streaming.deliveries import create_load_job
from tests.support.awkward import RUN_NUMBERS
from tests.support.comparing import assert_matches_sql, collect_sorted_rows
from tests.support.rows import parse_timestamp, order, trip, write_source
from tests.support.stopping import stopped_before_changing


def test_history_handles_one_or_more_runs_per_micro_batch(
    spark, warehouse, awkward_tables, tmp_path
):
    extracts = pq.read_table(
        f"{awkward_tables}/{TRIP_EXTRACTS.name}.parquet"
    ).to_pylist()

    def ingest_runs(run_numbers):
        write_source(
            tmp_path,
            TRIP_EXTRACTS,
            [row for row in extracts if row["run_no"] in run_numbers],
        )
        return queries.stream_trip_history(spark, str(tmp_path), warehouse.location)

    ingest_runs(RUN_NUMBERS[:1])
    with stopped_before_changing(trips.TRIP_HISTORY):
        ingest_runs(RUN_NUMBERS[1:2])
    history_df = ingest_runs(RUN_NUMBERS[2:])
    assert_matches_sql(
        history_df, load_sql_definition("stream_trip_history"), awkward_tables
    )


def test_late_arriving_row_splits_or_closes_load_gap(spark, warehouse, tmp_path):
    def ingest_and_get_breaches(*load_times):
        write_source(
            tmp_path,
            RAW_TRIPS,
            [trip(1, loaded_at=load_time) for load_time in load_times],
        )
        breaches_df = queries.stream_freshness_breaches(
            spark, str(tmp_path), warehouse.location
        )
        return collect_sorted_rows(
            breaches_df, "last_loaded_at", "gap_seconds", "status"
        )

    initial_breaches = ingest_and_get_breaches("2024-03-10", "2024-03-11 06:00")
    assert initial_breaches == [(parse_timestamp("2024-03-10"), 108_000, "error")]
    assert ingest_and_get_breaches("2024-03-10 06:00") == [
        (parse_timestamp("2024-03-10 06:00"), 86_400, "warn")
    ]
    assert (
        ingest_and_get_breaches("2024-03-10 12:00", "2024-03-10 18:00", "2024-03-11")
        == []
    )


def test_stream_with_new_checkpoint_is_not_treated_as_replay(
    spark, warehouse, tmp_path
):
    write_source(tmp_path, RAW_ORDERS, [order("a")])
    job = orders.category_revenue_job(
        warehouse, stream_source(spark, str(tmp_path), RAW_ORDERS)
    )
    job.catch_up()
    write_source(tmp_path, RAW_ORDERS, [order("b")])
    replace(job, name="started_afresh").catch_up()
    assert collect_sorted_rows(
        warehouse.read(orders.CATEGORY_REVENUE), "item_count", "revenue"
    ) == [(2, 24)]


def test_order_micro_batch_reads_only_affected_month_partitions(
    spark, warehouse, tmp_path
):
    def ingest_orders(*rows):
        write_source(tmp_path / "source", RAW_ORDERS, rows)
        return queries.stream_category_revenue(
            spark, str(tmp_path / "source"), warehouse.location
        )

    ingest_orders(order("may"), order("june", order_purchase_timestamp="2023-06-01"))
    # Deliberately corrupt the June partition so that any read of it fails.
    (june_file,) = Path(warehouse.location, orders.COUNTED_ITEMS).glob(
        "data/*/*2023-06-01/*.parquet"
    )
    june_file.write_bytes(b"unreadable")
    assert collect_sorted_rows(
        ingest_orders(order("may"), order("may too")), "item_count"
    ) == [(1,), (2,)]
