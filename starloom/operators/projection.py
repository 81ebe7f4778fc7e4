"""Helpers for quoting column names, building literals and blocking predicate pushdown."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, from_json, inline, lit, struct


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats it literally, even with dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def array_literal(values: list, data_type: str) -> Column:
    """Build an array from a single literal; `F.lit` would create one expression per element."""
    return from_json(lit(json.dumps(values)), data_type)


def select_without_pushdown(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select expensive columns without letting downstream filters recompute them.

    Spark pushes a filter below a plain projection by inlining the expressions, once per
    reference. It does not push one below a generator, even one that emits exactly one row.
    """
    return df.select(inline(array(struct(*columns))))
