"""Tests for CSV ingestion and its data quality checks, using files on disk."""

from __future__ import annotations

import os
from datetime import date

import pytest
from starloom.ingest.run_log import RunLogEntry, log_runs
from starloom.operators.checks import SizeRule
from starloom.schemas import RAW_TRIPS
from tests.support.comparing import collect_sorted_rows
from tests.support.rows import parse_timestamp, make_source_df, record, trip, write_csv

RUN_DATE = date(2024, 4, 2)
PERMISSIVE_SIZE_RULE = SizeRule(1)

# Synthetic records, four of which are deliberately malformed.
MIXED_RECORDS = [
    record(1, fare_amount=99),
    record(2, fare_amount="abc"),
    record(2, fare_amount=10),
    record(2, fare_amount=30),
    record(3, passenger_count="1.0"),
    record(4, tip_amount=""),
    record("x", pickup_datetime="2024-01-05T03:04:05"),
    record(
        6, pickup_datetime="2024-1-5 3:04:05", dropoff_datetime="2024-01-05 03:02:35"
    ),
]


@pytest.fixture
def inbox(spark, warehouse, tmp_path):
    warehouse.store(RAW_TRIPS.name, make_source_df(spark, RAW_TRIPS, [trip(1)]))
    write_csv(tmp_path / "inbox" / "mixed.csv", MIXED_RECORDS)
    return tmp_path / "inbox"


def test_log_runs_requires_run_date(warehouse):
    now = parse_timestamp("2024-03-10 02:30")
    with pytest.raises(ValueError, match="run_date"):
        log_runs(warehouse, [RunLogEntry(None, "SUCCESS", now)])
    log_runs(warehouse, [RunLogEntry(RUN_DATE, "SUCCESS", now)])
    assert collect_sorted_rows(warehouse.read("run_log")) == [
        (1, RUN_DATE, "SUCCESS", now)
    ]
