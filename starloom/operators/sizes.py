"""Size-based broadcast and partitioning helpers for stored relations. None triggers a Spark job."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame

# Below this size, a shuffle is cheaper than running expensive per-row work in one or two tasks.
REPARTITION_THRESHOLD_BYTES = 64 * 1024 * 1024

_UNITS = ["", "k", "m", "g", "t", "p"]


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is the total file size for stored data."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def can_broadcast(df: DataFrame) -> bool:
    """Whether the size is within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", threshold.strip().lower()
    ).groups()
    return estimate_size_in_bytes(df) <= int(number) * 1024 ** _UNITS.index(unit)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_if_small(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition a few small files across all cores, as Spark would read them in few tasks."""
    if estimate_size_in_bytes(df) >= REPARTITION_THRESHOLD_BYTES or len(
        df.inputFiles()
    ) >= _get_default_parallelism(df):
        return df
    return df.repartition(_get_default_parallelism(df), *unique_key)


def rebalance_by(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Cluster rows by partition columns before a write, splitting large partitions across tasks."""
    if not partition_cols:
        return df
    if estimate_size_in_bytes(df) >= REPARTITION_THRESHOLD_BYTES:
        return df.hint("rebalance", *partition_cols)
    return df.repartition(_get_default_parallelism(df), *partition_cols)


def _get_default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism
