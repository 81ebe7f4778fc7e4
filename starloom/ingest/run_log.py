"""Append-only run log. Reruns add new rows; existing rows are never merged or updated."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date, datetime

from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starloom.functions.amounts import zero_if_null
from starloom.schemas import RUN_LOG
from starloom.sources.tables import create_inline_table
from starloom.storage.table import Batch
from starloom.storage.warehouse import Warehouse

LOADED = "LOADED"
SKIPPED = "SKIPPED"
SUCCESS = "SUCCESS"


@dataclass(frozen=True)
class RunLogEntry:
    """The logical date, final status and completion time of a job run."""

    run_date: date
    status: str | None
    created_at: datetime | None

    def __post_init__(self) -> None:
        if self.run_date is None:
            raise ValueError("A run cannot be logged without its run_date")


def log_runs(
    warehouse: Warehouse, runs: Sequence[RunLogEntry], batch: Batch | None = None
) -> None:
    """Append runs, creating the log if it is missing. IDs increment from the current maximum."""
    log_table = warehouse.table(RUN_LOG.name)
    max_id = (
        log_table.read_or_empty(RUN_LOG.schema).agg(zero_if_null(F.max("id"))).scalar()
    )
    rows = [{"id": offset, **asdict(run)} for offset, run in enumerate(runs, start=1)]
    entries = create_inline_table(warehouse.spark, rows, RUN_LOG.schema).coalesce(1)
    log_table.append(entries.withColumn("id", col("id") + max_id), batch)


def log_deliveries(
    warehouse: Warehouse,
    deliveries: Sequence[Row],
    batch: Batch | None = None,
    now: datetime | None = None,
) -> None:
    """Log one run per loaded or skipped delivery, timestamped `now` (default: its arrival time)."""
    sorted_deliveries = sorted(
        deliveries, key=lambda row: (row.arrived_at, row.file_id)
    )
    runs = [
        RunLogEntry(row.run_date, row.status, now or row.arrived_at)
        for row in sorted_deliveries
    ]
    log_runs(warehouse, runs, batch)
