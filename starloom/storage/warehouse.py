"""A folder-based warehouse of named tables, with helpers for views and exports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.concurrency import run_concurrently
from starloom.storage import files
from starloom.storage.scratch import create_scratch_folder
from starloom.storage.table import Table


class Warehouse:
    """A set of tables under one root location, which defaults to a temporary scratch folder."""

    def __init__(self, spark: SparkSession, location: str | None = None) -> None:
        self.spark = spark
        self.location = (
            create_scratch_folder(spark) if location is None else location.rstrip("/")
        )

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return Table(self.spark, f"{self.location}/{name}")

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a table."""
        return self.table(name).read()

    def table_names(self, prefix: str = "") -> list[str]:
        """List all table names, such as `daily_revenue` or `snapshots/trip_history`."""
        names = []
        for entry in files.list_folder(self.spark, f"{self.location}/{prefix}"):
            if self.table(prefix + entry.name).exists():
                names.append(prefix + entry.name)
            elif entry.is_folder and not prefix:
                names += self.table_names(f"{entry.name}/")
        return names

    def store(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table, including all of its partitions, and read it back."""
        self.table(name).replace(df, partition_by)
        return self.read(name)

    def store_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several independent tables concurrently."""
        writes = [partial(self.table(name).replace, df) for name, df in tables.items()]
        run_concurrently(self.spark, *writes)


def register_view(name: str, df: DataFrame) -> DataFrame:
    """Register `df` as a temporary view for `spark.sql` without materializing it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def export(
    df: DataFrame,
    location: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> None:
    """Export `df` as plain files for external tools. The output folder must not already exist."""
    writer = df.write.format(file_format).partitionBy(*partition_by)
    if file_format == "csv":
        writer = writer.options(
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
    writer.save(location)
