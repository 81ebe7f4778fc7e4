"""Helpers for extracts: successive full snapshots of a table, identified by run number."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import lead

from starloom.storage.scratch import materialize, create_scratch_folder
from starloom.storage.table import Table

RUN_COLUMN = "run_no"


def run_order_window() -> WindowSpec:
    """Return an unpartitioned window ordered by run, meant for DataFrames with one row per run."""
    return Window.orderBy(RUN_COLUMN)


def iter_runs(
    extracts: DataFrame, run_numbers: Iterable[int] | None = None
) -> Iterator[tuple[int, DataFrame]]:
    """Yield `(run_no, extract)` for every run, or only those in `run_numbers`, oldest first.

    The extracts are partitioned by run in a single pass, so each run reads only its own rows.
    Empty input is treated as one empty run, so that a job still creates its table.
    """
    partitioned_table = Table(
        extracts.sparkSession, create_scratch_folder(extracts.sparkSession)
    )
    partitioned_table.append(extracts, partition_by=[RUN_COLUMN])
    if run_numbers is None:
        run_numbers = [int(value) for (value,) in partitioned_table.partitions()] or [0]
    for run_no in sorted(run_numbers):
        yield run_no, partitioned_table.read([(str(run_no),)]).drop(RUN_COLUMN)


def build_run_sequence(extracts: DataFrame) -> DataFrame:
    """Return each distinct run number with its `next_run`. Run numbers may have gaps."""
    runs = extracts.select(RUN_COLUMN).distinct()
    return materialize(
        runs.withColumn("next_run", lead(RUN_COLUMN).over(run_order_window()))
    )
