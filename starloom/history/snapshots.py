"""SCD Type 2 history tables for the raw trips, stored in a separate directory from the marts.

Marts can be rebuilt from the sources at any time; history cannot. Each run closes and opens
versions in one atomic commit, so an interrupted run leaves the table unchanged and can be retried.

Open versions are range-partitioned by trip id, and closed versions go to an append-only partition.
Each run detects changed trips from a narrow projection and rewrites only the affected ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from starloom.history.runs import RUN_COLUMN
from starloom.operators import versions
from starloom.operators.joins import prefilter_by_keys, semi_join
from starloom.plans.trips import TRIP_VALUE_COLUMNS
from starloom.storage.keyed import KeyedTable
from starloom.storage.scratch import materialize, scratch_scope
from starloom.storage.table import Batch, Table
from starloom.storage.warehouse import Warehouse

TRIP_HISTORY = "snapshots/trip_history"
TRIP_VALUE_HISTORY = "snapshots/trip_value_history"

_KEY = "trip_id"


def snapshot_trips(warehouse: Warehouse, raw: DataFrame) -> None:
    """Snapshot one run, opening a version for each trip that is new or has a newer load timestamp.

    All columns of `raw` are kept. Newly added columns are null in earlier versions.
    """
    snapshot_extracts(warehouse.table(TRIP_HISTORY), raw.withColumn(RUN_COLUMN, lit(1)))


def snapshot_extracts(
    table: Table, extracts: DataFrame, batch: Batch | None = None
) -> None:
    """Snapshot any number of complete runs in one pass, equivalent to applying them in order."""
    history = KeyedTable(table, [_KEY], settled=col("valid_to").isNotNull())
    with scratch_scope():
        current = None
        if table.exists():
            current = history.near(extracts)
            candidates = prefilter_by_keys(current, extracts, [_KEY])
            changed_keys = materialize(
                versions.find_changed_keys_by_timestamp(
                    candidates, extracts, _KEY, "loaded_at", RUN_COLUMN
                )
            )
            current, extracts = _filter_to_changed_trips(
                current, changed_keys
            ), _filter_to_changed_trips(extracts, changed_keys)
        history.upsert(compute_trip_versions(current, extracts), batch=batch)


def compute_trip_versions(history: DataFrame | None, extracts: DataFrame) -> DataFrame:
    """Return the versions the extracts open or close, or all versions if `history` is None."""
    return versions.build_versions_by_timestamp(
        history, extracts, _KEY, "loaded_at", RUN_COLUMN
    )


def snapshot_trip_values(warehouse: Warehouse, raw: DataFrame, run_no: int) -> None:
    """Snapshot one run by value, also capturing deletes and updates with no new load timestamp.

    This is a no-op unless `run_no` is greater than the last applied run number.
    """
    table = warehouse.table(TRIP_VALUE_HISTORY)
    is_closed = col("to_run").isNotNull()
    history = KeyedTable(table, [_KEY], settled=is_closed)
    with scratch_scope():
        current = None
        if table.exists():
            current = history.unsettled()
            changed_keys = materialize(
                versions.find_changed_keys_by_value(
                    current, raw, _KEY, TRIP_VALUE_COLUMNS
                )
            )
            current, raw = _filter_to_changed_trips(
                current, changed_keys
            ), _filter_to_changed_trips(raw, changed_keys)
        changes = versions.build_versions_by_value(
            current, raw, _KEY, TRIP_VALUE_COLUMNS, run_no
        )
        history.upsert(changes, batch=Batch("snapshot", run_no))


def _filter_to_changed_trips(df: DataFrame, changed_keys: DataFrame) -> DataFrame:
    return semi_join(prefilter_by_keys(df, changed_keys, [_KEY]), changed_keys, [_KEY])
