"""Discover CSV deliveries and parse them into records with line numbers and named fields.

Spark's CSV reader applies one header to all files and does not track record provenance. These
readers use each file's own header, and preserve each record's raw text and line number for
quarantine. Records never span lines, so large files can be split across tasks.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    format_string,
    get,
    lit,
    monotonically_increasing_id,
    nullif,
    raise_error,
    replace,
    reverse,
    size,
    struct,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from starloom.concurrency import run_concurrently
from starloom.functions.amounts import zero_if_null
from starloom.functions.parsing import split_csv
from starloom.operators.joins import skew_aware_join
from starloom.operators.sizes import repartition_if_small
from starloom.schemas import TRIP_FILES
from starloom.sources.tables import create_inline_table
from starloom.storage import files
from starloom.storage.scratch import materialize

_DELIVERY_SCHEMA = StructType(
    [column for column in TRIP_FILES.schema if column.name != "header_line"]
)
_PART_FILE_SCHEMA = (
    StructType()
    .add("file_id", "long")
    .add("part_no", "long")
    .add("part", "string")
    .add("header_line", "string")
)


@dataclass(frozen=True)
class Delivery:
    """A CSV file with a header, or a folder of such part files read as one in name order.

    Unless `registered` is true, `file_id` is only its position in a single directory listing.
    """

    file_id: int
    file_name: str
    run_date: date
    arrived_at: datetime
    parts: tuple[str, ...]
    registered: bool = False


def find_deliveries(
    spark: SparkSession,
    location: str,
    run_date: date | None = None,
    register: DataFrame | None = None,
) -> list[Delivery]:
    """List the deliveries at `location`, which is an inbox folder or a single file."""
    return describe_deliveries(
        spark, files.list_folder(spark, location), run_date, register
    )


def describe_deliveries(
    spark: SparkSession,
    entries: Sequence[files.FileEntry],
    run_date: date | None = None,
    register: DataFrame | None = None,
) -> list[Delivery]:
    """Assign a file ID, run date and arrival time to each inbox entry.

    Metadata comes from `register`, the sender's manifest (file_name, file_id, run_date,
    arrived_at), if provided. Otherwise IDs are assigned in name order, the arrival time is the
    modification time in UTC, and `run_date` defaults to the arrival date.
    """
    if register is None:
        metadata = {
            entry.name: (
                number,
                run_date or entry.modified_at.date(),
                entry.modified_at,
            )
            for number, entry in enumerate(
                sorted(entries, key=lambda entry: entry.name), start=1
            )
        }
    else:
        metadata = _get_registered_metadata(register, [entry.name for entry in entries])
    deliveries = []
    for entry in entries:
        file_id, file_run_date, arrived_at = metadata[entry.name]
        parts = _list_part_files(spark, entry)
        registered = register is not None
        deliveries.append(
            Delivery(file_id, entry.name, file_run_date, arrived_at, parts, registered)
        )
    return sorted(
        deliveries, key=lambda delivery: (delivery.arrived_at, delivery.file_id)
    )


def deliveries_to_df(spark: SparkSession, deliveries: Sequence[Delivery]) -> DataFrame:
    """Convert deliveries to a DataFrame of file_id, file_name, run_date and arrived_at."""
    return create_inline_table(
        spark, [vars(delivery) for delivery in deliveries], _DELIVERY_SCHEMA
    )


def read_records(
    spark: SparkSession,
    deliveries: Sequence[Delivery],
    columns: Sequence[str],
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return one row per non-empty data line, with file_id, line_no, line_text and `columns`.

    The files are scanned once and the output of `transform` is materialized. `transform` must keep
    every row and pass `file_id` and `line_no` through unchanged. Line numbers start at 1 after the
    header and count empty lines. A task only knows a line's position within its own file split, so
    the line counts of earlier splits are joined in afterwards from a table of per-split offsets.
    """
    headers = _read_headers(spark, deliveries)
    layouts = _with_field_positions(
        create_inline_table(spark, headers, _PART_FILE_SCHEMA), columns
    )
    unknown_file_error = raise_error(
        format_string("%s is not a part of any delivery", "part")
    )
    position = struct(
        "part_no", "split_start", "sequence", is_record().alias("is_record")
    )
    # Safe to broadcast: one small row per file, comparable to the scan's own file index.
    lines = (
        _read_lines(spark, [row["part"] for row in headers])
        .join(broadcast(layouts), "part", "left")
        .withColumns(
            {"file_id": coalesce("file_id", unknown_file_error), "line_no": position}
        )
    )
    staged_df = materialize(transform(_parse_named_fields(lines, columns)))

    indexed_df = staged_df.select("*", "line_no.*")
    offsets = materialize(_compute_split_offsets(indexed_df))
    index_in_split = col("sequence") - col("first_sequence")
    return (
        skew_aware_join(
            indexed_df,
            offsets,
            ["part_no", "split_start"],
            "inner",
            row_count="line_count",
        )
        .filter(col("is_record") & (index_in_split >= 0))
        .withColumn("line_no", col("lines_before") + index_in_split + 1)
        .select(*staged_df.columns)
    )


def parse_archived_records(
    headers: DataFrame, lines: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Parse deliveries archived as header and line tables into the `read_records` format."""
    layouts = _with_field_positions(headers.select("file_id", "header_line"), columns)
    lines = repartition_if_small(lines.filter(is_record()), "file_id", "line_no")
    return _parse_named_fields(
        skew_aware_join(lines, layouts, ["file_id"], "inner"), columns
    )


def is_record() -> Column:
    """Return a predicate for lines that count as records, meaning all non-empty lines."""
    return col("line_text") != ""


def _get_registered_metadata(register: DataFrame, names: list[str]) -> dict[str, tuple]:
    matched_rows = register.filter(col("file_name").isin(names)).collect()
    if sorted(row.file_name for row in matched_rows) != sorted(names):
        raise ValueError(
            f"The register must list each of these files once: {', '.join(names)}"
        )
    return {
        row.file_name: (row.file_id, row.run_date, row.arrived_at)
        for row in matched_rows
    }


def _list_part_files(spark: SparkSession, entry: files.FileEntry) -> tuple[str, ...]:
    """List the part files of an inbox entry, skipping zero-byte files."""
    parts = files.list_folder(spark, entry.location) if entry.is_folder else [entry]
    return tuple(part.location for part in parts if part.size and not part.is_folder)


def _read_headers(spark: SparkSession, deliveries: Sequence[Delivery]) -> list[dict]:
    """Return one row per part file with its header, reading only the start of each file."""

    def read_header(file_id: int, part_no: int, part: str) -> dict:
        values = (
            file_id,
            part_no,
            files.qualify_path(spark, part),
            files.read_first_line(spark, part),
        )
        return dict(zip(_PART_FILE_SCHEMA.fieldNames(), values, strict=True))

    parts = [
        (delivery.file_id, part) for delivery in deliveries for part in delivery.parts
    ]
    reads = [
        partial(read_header, file_id, n, part)
        for n, (file_id, part) in enumerate(parts)
    ]
    return run_concurrently(spark, *reads)


def _read_lines(spark: SparkSession, parts: Sequence[str]) -> DataFrame:
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", part) for part in parts]
    # Spark reports paths as URIs, where a plus sign is literal and must not be decoded as a space.
    part = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    return spark.read.text(escaped_paths).select(
        part.alias("part"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("sequence"),
        col("value").alias("line_text"),
    )


def _compute_split_offsets(lines: DataFrame) -> DataFrame:
    """Compute where each split's data lines start and how many data lines precede them."""
    header_lines = (col("split_start") == 0).cast("int")
    window = Window.partitionBy("file_id").orderBy("part_no", "split_start")
    lines_before = F.sum("line_count").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        lines.groupBy("file_id", "part_no", "split_start")
        .agg(
            (F.min("sequence") + header_lines).alias("first_sequence"),
            (count("*") - header_lines).alias("line_count"),
        )
        .withColumn("lines_before", zero_if_null(lines_before))
        .drop("file_id")
    )


def _with_field_positions(headers: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace `header_line` with each column's index in it, using the last index for duplicates."""

    def find_last_index(name: Column) -> Column:
        from_end = array_position(reverse("header"), name)
        return when(from_end > 0, size("header") - from_end).cast("int")

    return (
        headers.withColumn("header", split_csv(col("header_line")))
        .withColumn("positions", F.transform(lit(list(columns)), find_last_index))
        .drop("header", "header_line")
    )


def _parse_named_fields(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    lineage_cols = ["file_id", "line_no", "line_text"]
    fields = {
        name: get("fields", col("positions")[i]) for i, name in enumerate(columns)
    }
    parsed_df = lines.select(
        *lineage_cols, "positions", split_csv(col("line_text")).alias("fields")
    )
    field_cols = [nullif(value, lit("")).alias(name) for name, value in fields.items()]
    return parsed_df.select(*lineage_cols, *field_cols)
