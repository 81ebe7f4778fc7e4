"""Tables partitioned by key, so a batch reads and rewrites only the affected partitions."""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import when

from starloom.operators.joins import anti_join
from starloom.operators.ranges import even_cuts, range_start
from starloom.operators.sizes import rebalance_by, can_broadcast
from starloom.storage.scratch import materialize, scratch_scope
from starloom.storage.table import HIDDEN_PARTITION, Batch, Partition, Table

# A table with n key ranges targets n * ROWS_PER_RANGE rows per range, so range count and size both
# grow with the square root of the row count: 7 ranges for a million rows, 7,800 for a trillion.
ROWS_PER_RANGE = 16_384

_PARTITION_COLUMNS = [HIDDEN_PARTITION]
_SETTLED = "settled"


@dataclass(frozen=True)
class KeyedTable:
    """A table that supports upserts on `keys`, compared with null-safe equality.

    `partition` derives a row's partition from its keys. If omitted, the table is range-partitioned
    on the first key, which must be an integer. Rows matching the `settled` predicate are immutable
    and are stored in a separate append-only partition.
    """

    table: Table
    keys: Sequence[str]
    partition: Column | None = None
    settled: Column | None = None

    def near(self, batch: DataFrame) -> DataFrame:
        """Read the unsettled rows in the partitions a batch affects. May return a superset."""
        if self.table.partition_columns() != _PARTITION_COLUMNS:
            return self.table.read_or_empty(batch.schema)
        partitions = self._unsettled_partitions()
        return self.table.read(
            self._partitions_of(batch) if len(partitions) > 1 else partitions
        )

    def unsettled(self) -> DataFrame:
        """Read all rows outside the settled partition."""
        return self.table.read(self._unsettled_partitions())

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        self.table.replace(
            self._placed(df, self._splitting(df, [], 0)), _PARTITION_COLUMNS
        )

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append rows. Their keys must not already exist in the table."""
        self._adopt()
        partitioned_df = self._placed(df, self._range_starts())
        self.table.append(
            rebalance_by(partitioned_df, _PARTITION_COLUMNS), batch, _PARTITION_COLUMNS
        )

    def upsert(
        self,
        df: DataFrame,
        deleted_df: DataFrame | None = None,
        batch: Batch | None = None,
    ) -> None:
        """Delete existing rows whose keys appear in `df` or `deleted_df`, then insert `df`.

        Only affected partitions are read and rewritten, so empty inputs leave the data untouched.
        """
        if self.table.has_applied(batch):
            return
        self._adopt()
        with scratch_scope():
            df = materialize(df)
            changed_keys = df.select(*self.keys)
            if deleted_df is not None:
                changed_keys = changed_keys.unionByName(deleted_df.select(*self.keys))
            if not self.table.exists():
                self._rewrite(set(), df.limit(0), df, batch)
            elif partitions := self._partitions_of(changed_keys):
                retained_df = anti_join(
                    self.table.read(partitions), changed_keys, self.keys
                )
                self._rewrite(partitions, retained_df, df, batch)
            elif batch is not None:
                self.table.mark_applied(batch)

    def _rewrite(
        self,
        partitions: Collection[Partition],
        retained_df: DataFrame,
        new_df: DataFrame,
        batch: Batch | None,
    ) -> None:
        keys_df = retained_df.select(*self.keys).unionByName(new_df.select(*self.keys))
        bounds = self._range_starts()
        if not bounds or self._may_outgrow(bounds, partitions, new_df):
            bounds = self._splitting(keys_df, bounds, len(partitions))
        retained_df = self._placed(retained_df, bounds)
        new_df = self._placed(new_df, bounds)
        if can_broadcast(new_df.select(*self.keys)):
            # The join did not shuffle the retained rows, so they are still clustered by partition.
            df = retained_df.unionByName(
                rebalance_by(new_df, _PARTITION_COLUMNS), allowMissingColumns=True
            )
        else:
            df = rebalance_by(
                retained_df.unionByName(new_df, allowMissingColumns=True),
                _PARTITION_COLUMNS,
            )
        self.table.append(df, batch, _PARTITION_COLUMNS, replacing=partitions)

    def _adopt(self) -> None:
        """Repartition the table by key if it was written by a plain full refresh."""
        if self.table.exists() and self.table.partition_columns() != _PARTITION_COLUMNS:
            self.replace(self.table.read())

    def _range_starts(self) -> list[int]:
        if self.partition is not None:
            return []
        return sorted(int(value) for (value,) in self._unsettled_partitions())

    def _unsettled_partitions(self) -> set[Partition]:
        return self.table.partitions() - {(_SETTLED,)}

    def _may_outgrow(
        self, bounds: list[int], partitions: Collection[Partition], new_df: DataFrame
    ) -> bool:
        """Check if ranges would split if no rows were replaced. Needs no column reads or joins."""
        combined_df = (
            self.table.read(partitions)
            .select(*self.keys)
            .union(new_df.select(*self.keys))
        )
        return (
            _count_splits_needed(len(bounds), len(partitions), combined_df.count()) > 0
        )

    def _splitting(self, df: DataFrame, bounds: list[int], rewritten: int) -> list[int]:
        """Return range lower bounds, adding split points if the rewritten ranges are too large."""
        if self.partition is not None:
            return bounds
        count_splits = partial(_count_splits_needed, len(bounds), rewritten)
        return sorted({*bounds, *even_cuts(df, self.keys[0], count_splits)})

    def _name(self, bounds: Sequence[int]) -> Column:
        by_range = self.partition is None
        return (range_start(self.keys[0], bounds) if by_range else self.partition).cast(
            "string"
        )

    def _placed(self, df: DataFrame, bounds: Sequence[int]) -> DataFrame:
        partition_value = self._name(bounds)
        if self.settled is not None:
            partition_value = when(self.settled, _SETTLED).otherwise(partition_value)
        return df.withColumn(HIDDEN_PARTITION, partition_value)

    def _partitions_of(self, df: DataFrame) -> set[Partition]:
        return set(
            map(tuple, df.select(self._name(self._range_starts())).distinct().collect())
        )


def _count_splits_needed(n_ranges: int, rewritten: int, n_rows: int) -> int:
    """Return how many extra ranges are needed when the `rewritten` ranges hold `n_rows` rows."""
    n_unchanged = max(n_ranges - rewritten, 0)
    n_target = (
        math.isqrt(n_unchanged**2 + 4 * n_rows // ROWS_PER_RANGE) - n_unchanged
    ) // 2
    return n_target - max(rewritten, 1)
