"""Comparison of two versions of a row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, when


def differing_fields(old: Column, new: Column, field_names: Sequence[str]) -> Column:
    """Return the comma-separated names of fields that differ between two structs (null-safe)."""
    return concat_ws(
        ",", *[when(~old[name].eqNullSafe(new[name]), name) for name in field_names]
    )
