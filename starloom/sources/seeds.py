"""Readers for seeds: small, manually maintained CSV lookups whose text must load verbatim."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.schemas import Source
from starloom.sources.tables import conform_to_schema


def read_csv(
    spark: SparkSession,
    location: str,
    multiline: bool = False,
    line_break: str | None = None,
) -> DataFrame:
    """Read a UTF-8 CSV file with a header into string columns. Empty fields become null.

    `multiline` allows line breaks in quoted fields, but each file is then read by a single task.
    Embedded line breaks are preserved only if `line_break` matches the file's line separator.
    """
    return spark.read.csv(
        location,
        header=True,
        escape='"',
        multiLine=multiline,
        lineSep=line_break,
        mode="FAILFAST",
    )


def read_seed(spark: SparkSession, location: str, source: Source) -> DataFrame:
    """Read a seed's declared columns by name and cast them. Malformed records raise an error."""
    raw_df = read_csv(spark, location, multiline=True, line_break="\n")
    if any(name.endswith("\r") for name in raw_df.columns):
        raw_df = read_csv(spark, location, multiline=True, line_break="\r\n")
    return conform_to_schema(raw_df, source).select(*source.columns)
