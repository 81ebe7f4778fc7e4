"""Queries over archived CSV deliveries stored in the `trip_files` and `trip_lines` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from starloom.ingest import records
from starloom.ingest.run_log import LOADED, SKIPPED, log_deliveries
from starloom.schemas import RAW_TRIPS, RUN_LOG, TRIP_FILES, TRIP_LINES
from starloom.sources.deliveries import parse_archived_records, is_record
from starloom.sources.tables import read_source
from starloom.storage.scratch import materialize
from starloom.storage.warehouse import Warehouse


def parse_trip_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return successfully parsed records as typed trips, including their duration."""
    _, parsed = _parse_archive(spark, source_dir)
    return records.get_accepted_records(parsed)


def row_count_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check each delivery's row count against every configured size rule."""
    files = read_source(spark, source_dir, TRIP_FILES)
    return records.evaluate_size_rules(
        files, _read_record_lines(spark, source_dir), records.SIZE_RULES
    )


def delivery_header_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return deliveries with missing, extra or reordered columns, and their record counts."""
    files = read_source(spark, source_dir, TRIP_FILES)
    return records.detect_header_drift(files, _read_record_lines(spark, source_dir))


def trip_load_counters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dry-run the load and count read, rejected, inserted and duplicate records per delivery."""
    deliveries, parsed = _validate_archive(spark, source_dir)
    inserted = records.get_new_trips(
        deliveries, parsed, read_source(spark, source_dir, RAW_TRIPS)
    )
    return records.compute_load_counters(deliveries, inserted).drop(
        "file_name", "run_date", "arrived_at"
    )


def conflicting_resends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return re-sent trips that are dropped as duplicates but differ from the retained record."""
    deliveries, parsed = _validate_archive(spark, source_dir)
    return records.find_conflicting_resends(
        deliveries, parsed, read_source(spark, source_dir, RAW_TRIPS)
    )


def run_log_append(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Log one run per delivery, first seeding the log from the source if it does not exist."""
    warehouse = Warehouse(spark, warehouse_dir)
    log_table = warehouse.table(RUN_LOG.name)
    if not log_table.exists():
        log_table.replace(read_source(spark, source_dir, RUN_LOG))
    files = read_source(spark, source_dir, TRIP_FILES)
    size_checks = records.evaluate_size_rules(
        files, _read_record_lines(spark, source_dir), [records.DELIVERY_SIZE_RULE]
    )
    status = when(col("outcome") == "pass", LOADED).otherwise(SKIPPED).alias("status")
    deliveries = files.join(size_checks, "file_id").select(
        "file_id", "run_date", "arrived_at", status
    )
    log_deliveries(warehouse, deliveries.collect())
    return log_table.read()


def _read_record_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, TRIP_LINES).filter(is_record())


def _parse_archive(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    files = read_source(spark, source_dir, TRIP_FILES)
    lines = read_source(spark, source_dir, TRIP_LINES)
    return files, records.parse_records(
        parse_archived_records(files, lines, records.TRIP_FIELDS)
    )


def _validate_archive(
    spark: SparkSession, source_dir: str
) -> tuple[DataFrame, DataFrame]:
    files, parsed = _parse_archive(spark, source_dir)
    parsed = materialize(parsed)
    return (
        materialize(
            records.validate_deliveries(files, parsed, records.DELIVERY_SIZE_RULE)
        ),
        parsed,
    )
