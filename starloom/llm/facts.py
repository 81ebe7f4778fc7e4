"""Broadcast helper for joining narrow per-document results back to the document text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, size

# About 100 MB as a hash table, assuming one row per value.
MAX_BROADCAST_VALUES = 1_000_000


def broadcast_if_small(df: DataFrame, array_col: str | None = None) -> DataFrame:
    """Add a broadcast hint if a materialized DataFrame is small, to avoid shuffling document text.

    Each row and each element of `array_col` counts as one value toward `MAX_BROADCAST_VALUES`.
    """
    values_per_row = lit(1) if array_col is None else 1 + size(array_col)
    total_values = df.agg(F.sum(values_per_row)).first()[0] or 0
    return broadcast(df) if total_values <= MAX_BROADCAST_VALUES else df
