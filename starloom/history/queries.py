"""History queries over orders and `trip_extracts`, a full trip table extract per build run.

Queries that take a `warehouse_dir` replay the runs sequentially against a stored table, using a
temporary warehouse if none is given. The others compute all runs in a single pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starloom.history import customers, nightly, snapshots
from starloom.history.runs import RUN_COLUMN, iter_runs
from starloom.operators.versions import point_in_time_join
from starloom.plans.staged import read_delivered_orders
from starloom.schemas import BUILD_RUNS, TRIP_EXTRACTS
from starloom.sources.tables import read_source
from starloom.storage.warehouse import Warehouse


def trip_history_snapshot(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 trip history, adding a version when a trip's load timestamp advances."""
    warehouse = Warehouse(spark, warehouse_dir)
    for _, raw in iter_runs(read_source(spark, source_dir, TRIP_EXTRACTS)):
        snapshots.snapshot_trips(warehouse, raw)
    return warehouse.read(snapshots.TRIP_HISTORY)


def trip_history_with_deletes(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the trip value history, including deletes and updates with no new load timestamp."""
    warehouse = Warehouse(spark, warehouse_dir)
    for run_no, raw in iter_runs(read_source(spark, source_dir, TRIP_EXTRACTS)):
        snapshots.snapshot_trip_values(warehouse, raw, run_no)
    return warehouse.read(snapshots.TRIP_VALUE_HISTORY)


def nightly_warehouse_run(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the nightly pipeline for each build run and report its status and control totals."""
    warehouse = Warehouse(spark, warehouse_dir)

    def build_report(run_no: int | None, status: str | None) -> DataFrame:
        run_cols = lit(run_no).cast("long").alias(RUN_COLUMN), lit(status).cast(
            "string"
        ).alias("status")
        return nightly.get_control_totals(warehouse).select(*run_cols, "*")

    start_times = dict(
        read_source(spark, source_dir, BUILD_RUNS)
        .select(RUN_COLUMN, "started_at")
        .collect()
    )
    reports = build_report(None, None).limit(0)
    for run_no, raw in iter_runs(
        read_source(spark, source_dir, TRIP_EXTRACTS), start_times
    ):
        result = nightly.run_nightly(warehouse, raw, start_times[run_no])
        reports = reports.union(build_report(run_no, result.status))
    return reports


def trips_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the version of each trip that was valid at the start of each build run."""
    history = snapshots.compute_trip_versions(
        None, read_source(spark, source_dir, TRIP_EXTRACTS)
    )
    build_runs = read_source(spark, source_dir, BUILD_RUNS).select(*BUILD_RUNS.columns)
    return point_in_time_join(history, build_runs, "started_at").select(
        RUN_COLUMN,
        "trip_id",
        "pickup_datetime",
        "fare_amount",
        "tip_amount",
        "total_amount",
        "valid_from",
        "valid_to",
    )


def customer_location_history(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 customer dimension with one location per customer at any time."""
    history = customers.build_location_history(read_delivered_orders(spark, source_dir))
    return Warehouse(spark, warehouse_dir).store("customer_location_history", history)
