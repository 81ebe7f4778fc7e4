"""End-to-end CLI tests that run commands in the order a scheduler would."""

from __future__ import annotations

import pytest

from starloom.catalog import QUERIES
from starloom.cli import main
from starloom.history.snapshots import TRIP_HISTORY, TRIP_VALUE_HISTORY
from starloom.schemas import RAW_ORDERS, RAW_TRIPS, TAXI_ZONES
from starloom.storage.warehouse import Warehouse
from tests.support.comparing import collect_sorted_rows
from tests.support.rows import (
    parse_timestamp,
    order,
    record,
    trip,
    write_csv,
    write_source,
)


@pytest.fixture
def source_dir(spark, tmp_path) -> str:
    write_source(tmp_path / "source", TAXI_ZONES, [])
    write_source(tmp_path / "source", RAW_ORDERS, [order("a")])
    return write_source(
        tmp_path / "source", RAW_TRIPS, [trip(1, loaded_at="2024-01-07 02:00")]
    )


def run(command_line: str) -> int:
    return main(command_line.split())


def test_pipeline_builds_marts_and_history_tables_from_csv(warehouse, tmp_path, capsys):
    write_csv(tmp_path / "inbox" / "trips.csv", map(record, range(100)))
    write_csv(
        tmp_path / "zones.csv", ["1,Pier,East"], header="zone_id,zone_name,borough"
    )
    warehouse_arg = f"--warehouse {warehouse.location}"
    assert (
        run(f"load --input {tmp_path}/inbox --run-date 2024-04-02 {warehouse_arg}") == 0
    )
    assert "rows_inserted=100" in capsys.readouterr().out
    assert run(f"load-zones --input {tmp_path}/zones.csv {warehouse_arg}") == 0
    for command in [
        "build-trips",
        "update-fact --full-refresh",
        "update-fact --prune-by load_date",
        "update-revenue",
        "refresh-mart",
        "nightly",
        "snapshot",
        "snapshot-values --run-no 1",
    ]:
        assert run(f"{command} --source {warehouse.location} {warehouse_arg}") == 0
    assert run(f"log-run {warehouse_arg}") == 0

    assert collect_sorted_rows(
        warehouse.read("daily_revenue"), "total_trips", "total_revenue"
    ) == [(100, 2200)]
    assert (
        warehouse.read(TRIP_HISTORY).count()
        == warehouse.read(TRIP_VALUE_HISTORY).count()
        == 100
    )
    assert collect_sorted_rows(warehouse.read("run_log"), "status") == [
        ("LOADED",),
        ("SUCCESS",),
        ("SUCCESS",),
    ]
    assert (
        run(f"stream daily-revenue --source {warehouse.location} {warehouse_arg}") == 1
    )
    assert run(f"stream daily-revenue --source {tmp_path}/nowhere {warehouse_arg}") == 1

    capsys.readouterr()
    statement = (
        "SELECT count(*) * 1001 FROM clean_trips JOIN trip_history USING (trip_id)"
    )
    assert main(["sql", statement, *warehouse_arg.split()]) == 0
    assert "100100" in capsys.readouterr().out


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        run("query --help")
    assert "daily_revenue\n    Trips, revenue" in capsys.readouterr().out
    assert all(query.__doc__ for query in QUERIES.values())


def test_exit_code_reflects_check_failures(warehouse, source_dir, tmp_path, capsys):
    path_args = f"--source {source_dir} --warehouse {warehouse.location}"
    assert run(f"build-trips {path_args}") == run(f"build-orders {path_args}") == 0
    check_command = (
        f"check --warehouse {warehouse.location} --offenders {tmp_path}/offenders"
    )
    violations = Warehouse(warehouse.spark, f"{tmp_path}/offenders")
    assert (
        run(check_command) == run(f"audit-keys --warehouse {warehouse.location}") == 0
    )
    assert capsys.readouterr().out.count("status=pass") == 17
    write_source(tmp_path / "source", RAW_ORDERS, [order("b", price=None)])
    assert run(check_command) == 1
    assert capsys.readouterr().out.count("status=pass") == 16
    assert collect_sorted_rows(
        violations.read("delivered_orders_not_null_price"), "order_id"
    ) == [("b",)]
    (tmp_path / "source" / "raw_orders.parquet" / "part-001.parquet").unlink()
    assert (
        run(check_command) == 0
        and violations.read("delivered_orders_not_null_price").isEmpty()
    )


def test_freshness_respects_reference_time_and_thresholds(source_dir, capsys):
    command = f"freshness --source {source_dir} --now 2024-01-07T05:00 --warn-hours 1"
    assert run(command) == 0
    assert "status=warn" in capsys.readouterr().out
    assert run(f"{command} --error-hours 2.5") == 1


def test_query_exports_results_to_csv(source_dir, tmp_path):
    output_args = f"--output {tmp_path}/out --format csv"
    assert run(f"query revenue_by_category --source {source_dir} {output_args}") == 0
    (csv_path,) = (tmp_path / "out").glob("*.csv")
    assert csv_path.read_text().splitlines()[1] == "games,1,12.00"


def test_compacts_streaming_table_and_lists_stale_files(warehouse, source_dir, capsys):
    warehouse_arg = f"--warehouse {warehouse.location}"
    assert run(f"stream customers --source {source_dir} {warehouse_arg}") == 0
    assert run(f"compact live_customer_dimension {warehouse_arg}") == 0
    assert run(f"stale-files live_customer_dimension {warehouse_arg}") == 0
    assert "/data/" in capsys.readouterr().out
    assert collect_sorted_rows(warehouse.read("live_customer_dimension")) == [
        ("c1", "north", "AA")
    ]
