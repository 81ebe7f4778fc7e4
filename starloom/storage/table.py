"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder deletes it first, so an interrupted job loses the table, and a job
cannot overwrite its own input. Instead, each write goes to a new, optionally partitioned folder
under `data/`, and is committed by a small manifest under `versions/` that lists the table's
folders. Nothing is ever deleted, so writes do not affect concurrent readers; `stale_paths` lists
the folders that a retention job can remove.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from starloom.operators.projection import quoted
from starloom.operators.sizes import rebalance_by
from starloom.storage import files

# Internal partition column, used only for storage layout and dropped on read.
HIDDEN_PARTITION = "_part"

# A partition's column values, as strings.
Partition = tuple[str | None, ...]

_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Batch:
    """An increasing, per-writer batch ID for idempotent writes. Tables skip applied batches."""

    writer: str
    number: int


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: StructType = field(default_factory=StructType)
    partition_by: list[str] = field(default_factory=list)
    paths: list[str] = field(default_factory=list)
    last_batches: dict[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class Table:
    """A versioned table that supports one writer at a time and any number of readers."""

    spark: SparkSession
    location: str

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._has_version(1)

    def has_applied(self, batch: Batch | None) -> bool:
        """Return whether this batch, or a later one from the same writer, has been committed."""
        if batch is None:
            return False
        return batch.number <= self._current().last_batches.get(
            batch.writer, batch.number - 1
        )

    def mark_applied(self, batch: Batch) -> None:
        """Commit a batch with no data changes, so that earlier batches are skipped from now on."""
        current = self._existing()
        self._commit(current, current.paths, batch)

    def partition_columns(self) -> list[str]:
        """Return the table's partition columns."""
        return self._current().partition_by

    def partitions(self) -> set[Partition]:
        """Return the non-empty partitions."""
        return set(map(_parse_partition, self._current().paths))

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later writes."""
        current = self._existing()
        paths = [
            path
            for path in current.paths
            if partitions is None or _parse_partition(path) in partitions
        ]
        return self._scan(current, paths).drop(HIDDEN_PARTITION)

    def read_last_write(self) -> DataFrame:
        """Read the rows added by the latest write."""
        current = self._existing()
        latest_write = [path.split("/")[0] for path in current.paths[-1:]]
        paths = [path for path in current.paths if path.split("/")[0] in latest_write]
        return self._scan(current, paths).drop(HIDDEN_PARTITION)

    def read_or_empty(self, schema: StructType) -> DataFrame:
        """Read the table, or return an empty DataFrame with `schema` if it does not exist."""
        return self.read() if self.exists() else self._scan(_Version(schema=schema), [])

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Overwrite the table's data, schema and partitioning.

        As with any partitioned Parquet, an empty string in a partition column reads back as null.
        """
        version = replace(
            self._current(), schema=df.schema, partition_by=list(partition_by)
        )
        self._commit(version, self._write(rebalance_by(df, partition_by), partition_by))

    def append(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        partition_by: Sequence[str] = (),
        replacing: Collection[Partition] = (),
    ) -> None:
        """Append `df` and drop the existing rows of the `replacing` partitions in one commit.

        A missing table is created with `partition_by`. New columns are null in existing rows.
        """
        if not self.has_applied(batch):
            version = self._extended(df.schema, partition_by)
            retained_paths = [
                path
                for path in version.paths
                if _parse_partition(path) not in replacing
            ]
            self._commit(
                version,
                [*retained_paths, *self._write(df, version.partition_by)],
                batch,
            )

    @contextmanager
    def appending(
        self, df: DataFrame, batch: Batch | None = None
    ) -> Iterator[DataFrame]:
        """Stage `df` and yield the written rows. Commit the append only if the block succeeds."""
        version = self._extended(df.schema, ())
        staged_paths = self._write(df, version.partition_by)
        yield self._scan(version, staged_paths)
        if not self.has_applied(batch):
            self._commit(version, [*version.paths, *staged_paths], batch)

    def compact(self) -> None:
        """Rewrite the table into evenly sized files after many small writes."""
        current = self._existing()
        df = self._scan(current, current.paths)
        self.replace(
            df if current.partition_by else df.hint("rebalance"), current.partition_by
        )

    def stale_paths(self) -> list[str]:
        """List unreferenced folders that were replaced or orphaned by an interrupted write.

        In-progress writes also appear stale, so call this only when no job is writing the table.
        """
        current = self._current()
        data_dir = f"{self.location}/data"
        live_writes = {path.split("/")[0] for path in current.paths}
        stale = set(files.list_subfolder_names(self.spark, data_dir)) - live_writes
        for write_dir in live_writes:
            stale.update(self._folders_below(write_dir, len(current.partition_by)))
        return [
            f"{data_dir}/{path}" for path in sorted(stale.difference(current.paths))
        ]

    def _scan(self, version: _Version, paths: Sequence[str]) -> DataFrame:
        if not paths:
            columns = [
                lit(None).cast(col.dataType).alias(col.name) for col in version.schema
            ]
            return self.spark.range(1).select(*columns).filter(lit(False))
        # Spark treats the write folder as an extra partition level, so one scan covers all writes.
        schema = StructType([*version.schema]).add("_write", "string")
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.location}/data"
        )
        df = reader.parquet(*[f"{self.location}/data/{path}" for path in paths])
        return df.select(*map(quoted, version.schema.fieldNames()))

    def _write(self, df: DataFrame, partition_by: Sequence[str]) -> list[str]:
        write_dir = f"_write={uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(f"{self.location}/data/{write_dir}")
        return self._folders_below(write_dir, len(partition_by))

    def _folders_below(self, path: str, depth: int) -> list[str]:
        if not depth:
            return [path]
        names = files.list_subfolder_names(self.spark, f"{self.location}/data/{path}")
        return [
            leaf
            for name in names
            for leaf in self._folders_below(f"{path}/{name}", depth - 1)
        ]

    def _has_version(self, number: int) -> bool:
        return files.exists(self.spark, f"{self.location}/versions/{number}.json")

    def _current(self) -> _Version:
        # Versions are sequential from 1, so exponential search finds the latest without a listing.
        upper_bound = 1
        while self._has_version(upper_bound):
            upper_bound *= 2
        number = bisect_left(
            range(1, upper_bound),
            True,
            lo=upper_bound // 2,
            key=lambda n: not self._has_version(n),
        )
        if not number:
            return _Version()
        manifest = json.loads(
            files.read_text(self.spark, f"{self.location}/versions/{number}.json")
        )
        return _Version(
            **manifest | {"schema": StructType.fromJson(manifest["schema"])}
        )

    def _existing(self) -> _Version:
        if not (current := self._current()).number:
            raise FileNotFoundError(f"No table has been written at {self.location}")
        return current

    def _extended(self, schema: StructType, partition_by: Sequence[str]) -> _Version:
        if not (current := self._current()).number:
            return _Version(schema=schema, partition_by=list(partition_by))
        return replace(current, schema=_merge_schemas(current.schema, schema))

    def _commit(
        self, base: _Version, paths: list[str], batch: Batch | None = None
    ) -> None:
        last_batches = base.last_batches | (
            {batch.writer: batch.number} if batch else {}
        )
        version = replace(
            base, number=base.number + 1, paths=paths, last_batches=last_batches
        )
        contents = json.dumps(
            vars(version) | {"schema": version.schema.jsonValue()}
        ).encode()
        files.publish(
            self.spark, f"{self.location}/versions", f"{version.number}.json", contents
        )


def _parse_partition(path: str) -> Partition:
    values = (unquote(folder.partition("=")[2]) for folder in path.split("/")[1:])
    return tuple(None if value == _NULL_PARTITION_VALUE else value for value in values)


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Append new columns to the existing schema. Raises ValueError if a column's type changes."""
    existing_types = {
        column.name: column.dataType.simpleString() for column in existing
    }
    for column in incoming:
        new_type = column.dataType.simpleString()
        if existing_types.get(column.name, new_type) != new_type:
            raise ValueError(
                f"Column {column.name} is stored as {existing_types[column.name]}, not {new_type}"
            )
    return StructType(
        [
            *existing,
            *(column for column in incoming if column.name not in existing_types),
        ]
    )
