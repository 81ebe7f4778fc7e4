"""Warehouse jobs for taxi trips and shop orders, one command per job.

Commands exit with 1 on an error or a data quality failure, so a scheduler can chain and retry them.
"""

from __future__ import annotations

import inspect
import logging
import tomllib
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, Row, SparkSession

from starloom.catalog import QUERIES
from starloom.history import changes, incremental, nightly, snapshots
from starloom.ingest import load
from starloom.ingest.records import DELIVERY_SIZE_RULE
from starloom.ingest.run_log import SUCCESS, RunLogEntry, log_runs
from starloom.operators.checks import FreshnessLimits, SizeRule, TooFewRowsError
from starloom.plans import published
from starloom.plans import queries as plans
from starloom.plans.build import refresh_trip_mart
from starloom.quality.loads import TRIP_FRESHNESS_LIMITS, freshness
from starloom.quality.warehouse import (
    audit_foreign_keys,
    check_warehouse,
    store_failed_rows,
)
from starloom.schemas import RAW_ORDERS, RAW_TRIPS, TRIP_EXTRACTS
from starloom.session import build_session
from starloom.sources.database import DatabaseTable
from starloom.sources.deliveries import Delivery, find_deliveries
from starloom.sources.tables import read_source, stream_source
from starloom.storage.warehouse import Warehouse, export
from starloom.streaming import deliveries as delivery_streams
from starloom.streaming import orders as order_streams
from starloom.streaming import trips as trip_streams

log = logging.getLogger(__name__)

STREAMS = {
    "daily-revenue": (trip_streams.daily_revenue_job, RAW_TRIPS),
    "trip-windows": (trip_streams.windows_job, RAW_TRIPS),
    "trip-quality": (trip_streams.quality_job, RAW_TRIPS),
    "freshness": (trip_streams.freshness_job, RAW_TRIPS),
    "trip-upsert": (trip_streams.upsert_job, TRIP_EXTRACTS),
    "trip-history": (trip_streams.history_job, TRIP_EXTRACTS),
    "customers": (order_streams.customer_dimension_job, RAW_ORDERS),
    "category-revenue": (order_streams.category_revenue_job, RAW_ORDERS),
}


class DataQualityError(RuntimeError):
    """Raised when a validation command completes and finds data quality failures."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    options = _build_parser().parse_args(argv)
    try:
        options.run(build_session(f"starloom {options.command}"), options)
    except (DataQualityError, TooFewRowsError, FileNotFoundError) as exc:
        log.error("%s", exc)
        return 1
    return 0


def _load(spark: SparkSession, options: Namespace) -> None:
    """Load CSV deliveries, timestamped with --now or else the file times, and print the counts."""
    warehouse = Warehouse(spark, options.warehouse)
    deliveries = _find_deliveries(spark, options)
    _print_report(
        load.load_deliveries(
            warehouse, deliveries, _get_size_rule(options), now=options.now
        )
    )


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Load late CSV deliveries, timestamped with the run time, and update the incremental fact."""
    warehouse = Warehouse(spark, options.warehouse)
    deliveries = _find_deliveries(spark, options)
    _print_report(
        load.backfill(
            warehouse, deliveries, _get_run_time(options), _get_size_rule(options)
        )
    )


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Load CSV deliveries, then rebuild the table `loaded_daily_revenue`."""
    warehouse = Warehouse(spark, options.warehouse)
    deliveries = _find_deliveries(spark, options)
    load.refresh_daily_revenue(warehouse, deliveries, _get_size_rule(options))


def _watch(spark: SparkSession, options: Namespace) -> None:
    """Watch a landing directory and load each new CSV delivery once."""
    warehouse = Warehouse(spark, options.warehouse)
    job = delivery_streams.create_load_job(
        warehouse, options.input, _get_size_rule(options)
    )
    job.start(options.every).awaitTermination()


def _load_zones(spark: SparkSession, options: Namespace) -> None:
    """Overwrite the zone lookup from a CSV file and rebuild the location dimension."""
    load.load_zones(Warehouse(spark, options.warehouse), options.input)


def _extract(spark: SparkSession, options: Namespace) -> None:
    """Extract raw trips or raw orders from a database into the warehouse."""
    settings = tomllib.loads(options.connection.read_text(encoding="utf-8"))
    url = settings.pop("url")
    properties = {name: str(value) for name, value in settings.items()}
    table = DatabaseTable(url, options.table, options.key, properties)
    warehouse = Warehouse(spark, options.warehouse)
    if options.into == RAW_ORDERS.name:
        load.stage_orders(warehouse, table, RAW_ORDERS, options.partitions)
    else:
        load.extract_table(warehouse, table, RAW_TRIPS, options.partitions)


def _build_trips(spark: SparkSession, options: Namespace) -> None:
    """Build every trip view and table."""
    _print_report(
        plans.trip_warehouse_build(spark, options.source, options.warehouse).collect()
    )


def _build_orders(spark: SparkSession, options: Namespace) -> None:
    """Build the order star schema."""
    _print_report(
        plans.order_star_build(spark, options.source, options.warehouse).collect()
    )


def _update_fact(spark: SparkSession, options: Namespace) -> None:
    """Upsert newly loaded trips into the incremental fact table."""
    warehouse = Warehouse(spark, options.warehouse)
    raw = _read_raw_trips(spark, options)
    incremental.update_trip_fact(warehouse, raw, options.full_refresh, options.prune_by)


def _refresh_mart(spark: SparkSession, options: Namespace) -> None:
    """Overwrite the trip fact table partitioned by pickup date."""
    refresh_trip_mart(
        Warehouse(spark, options.warehouse), _read_raw_trips(spark, options)
    )


def _nightly(spark: SparkSession, options: Namespace) -> None:
    """Update and validate trip history, fact and revenue if the source is fresh; log the run."""
    warehouse = Warehouse(spark, options.warehouse)
    raw = _read_raw_trips(spark, options)
    result = nightly.run_nightly(
        warehouse, raw, _get_run_time(options), _get_freshness_limits(options)
    )
    _print_report([result.freshness, *result.checks, Row(run=result.status)])


def _update_revenue(spark: SparkSession, options: Namespace) -> None:
    """Overwrite only the changed dates in the daily revenue table."""
    changes.update_daily_revenue(
        Warehouse(spark, options.warehouse), _read_raw_trips(spark, options)
    )


def _snapshot(spark: SparkSession, options: Namespace) -> None:
    """Add a version to the trip history for each trip with a newer load timestamp."""
    snapshots.snapshot_trips(
        Warehouse(spark, options.warehouse), _read_raw_trips(spark, options)
    )


def _snapshot_values(spark: SparkSession, options: Namespace) -> None:
    """Record changed and deleted trips in the value history."""
    warehouse = Warehouse(spark, options.warehouse)
    snapshots.snapshot_trip_values(
        warehouse, _read_raw_trips(spark, options), options.run_no
    )


def _check(spark: SparkSession, options: Namespace) -> None:
    """Run all declared data quality checks on a built warehouse; fail if any check fails."""
    warehouse = Warehouse(spark, options.warehouse)
    views = published.staging_views(warehouse)
    report = check_warehouse(warehouse, views).collect()
    if options.offenders:
        store_failed_rows(warehouse, views, Warehouse(spark, options.offenders))
    _print_report(sorted(report))
    if failed_count := sum(row.status == "fail" for row in report):
        raise DataQualityError(f"{failed_count} of {len(report)} checks failed")


def _audit_keys(spark: SparkSession, options: Namespace) -> None:
    """Check fact table foreign keys; fail if any is missing from its dimension."""
    report = audit_foreign_keys(Warehouse(spark, options.warehouse)).collect()
    _print_report(sorted(report))
    if orphan_count := sum(row.orphan_rows for row in report):
        raise DataQualityError(f"{orphan_count} foreign keys find no dimension row")


def _freshness(spark: SparkSession, options: Namespace) -> None:
    """Check the age of the most recently loaded trip; fail if it exceeds the error threshold."""
    freshness_row = freshness(
        _read_raw_trips(spark, options),
        _get_run_time(options),
        _get_freshness_limits(options),
    ).first()
    _print_report([freshness_row])
    if freshness_row.status == "error":
        raise DataQualityError("The raw trips are stale")


def _log_run(spark: SparkSession, options: Namespace) -> None:
    """Append one row to the run log."""
    now = _get_run_time(options)
    entry = RunLogEntry(options.run_date or now.date(), options.status, now)
    log_runs(Warehouse(spark, options.warehouse), [entry])


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Update a table by streaming new files from a plain Parquet source table."""
    make_job, source = STREAMS[options.stream]
    stream_df = stream_source(spark, options.source, source)
    make_job(Warehouse(spark, options.warehouse), stream_df).start(
        options.every
    ).awaitTermination()


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query and export or preview the result."""
    _export_or_show(QUERIES[options.query](spark, options.source), options)


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Run SQL against a warehouse's tables and views, and export or preview the result."""
    published.open_warehouse(spark, options.warehouse)
    _export_or_show(spark.sql(options.statement), options)


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Rewrite a table into evenly sized files."""
    Warehouse(spark, options.warehouse).table(options.table).compact()


def _stale_files(spark: SparkSession, options: Namespace) -> None:
    """List the directories that a table no longer references."""
    for path in Warehouse(spark, options.warehouse).table(options.table).stale_paths():
        print(path)


def _read_raw_trips(spark: SparkSession, options: Namespace) -> DataFrame:
    return read_source(spark, options.source, RAW_TRIPS)


def _find_deliveries(spark: SparkSession, options: Namespace) -> list[Delivery]:
    manifest_df = spark.read.parquet(options.register) if options.register else None
    return find_deliveries(spark, options.input, options.run_date, manifest_df)


def _export_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        export(df, options.output, options.format, options.partition_by)
    else:
        df.show(truncate=False)


def _get_freshness_limits(options: Namespace) -> FreshnessLimits:
    return FreshnessLimits(options.warn_hours, options.error_hours)


def _get_size_rule(options: Namespace) -> SizeRule:
    return SizeRule(options.min_rows, options.on_fail)


def _get_run_time(options: Namespace) -> datetime:
    return options.now or datetime.now(UTC).replace(tzinfo=None)


def _parse_hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def _print_report(report: Sequence[Row]) -> None:
    for row in report:
        print(" ".join(f"{name}={value}" for name, value in row.asDict().items()))


_OPTIONS = {
    "--source": dict(
        required=True, help="folder of Parquet tables; or, in batch, a warehouse"
    ),
    "--warehouse": dict(required=True, help="folder of the warehouse's tables"),
    "--input": dict(required=True, help="a CSV file, or a folder of them"),
    "--run-date": dict(type=date.fromisoformat, help="the day that the run is for"),
    "--min-rows": dict(
        type=int, default=DELIVERY_SIZE_RULE.min_rows, help="records a delivery needs"
    ),
    "--on-fail": dict(
        choices=["skip", "raise"], default="skip", help="if it has fewer"
    ),
    "--every": dict(help="keep running at this interval, such as '5 minutes'"),
    "--connection": dict(
        type=Path, required=True, help="TOML file: `url` and other JDBC options"
    ),
    "--into": dict(choices=[RAW_TRIPS.name, RAW_ORDERS.name], default=RAW_TRIPS.name),
    "--key": dict(
        default="trip_id", help="indexed column by which the read is divided"
    ),
    "--partitions": dict(type=int, default=8, help="parallel database connections"),
    "--full-refresh": dict(
        action="store_true", help="rebuild the table from all trips"
    ),
    "--run-no": dict(
        type=int, required=True, help="a number above that of the previous run"
    ),
    "--now": dict(
        type=datetime.fromisoformat, help="the run's clock; by default the time in UTC"
    ),
    "--warn-hours": dict(
        type=_parse_hours,
        default=TRIP_FRESHNESS_LIMITS.warn_after,
        help="age that warns",
    ),
    "--error-hours": dict(
        type=_parse_hours,
        default=TRIP_FRESHNESS_LIMITS.error_after,
        help="age that fails",
    ),
    "--status": dict(default=SUCCESS, help="how the run ended"),
    "--output": dict(help="a new folder for the result"),
    "--format": dict(choices=["parquet", "orc", "json", "csv"], default="parquet"),
    "--partition-by": dict(nargs="+", default=[], metavar="COLUMN"),
    "--register": dict(
        help="Parquet list of the files: file_name, file_id, run_date, arrived_at"
    ),
    "--prune-by": dict(
        metavar="COLUMN", help="a column that always holds the date of loaded_at"
    ),
    "--offenders": dict(
        help="a folder in which to store the rows that fail each check"
    ),
    "statement": dict(help="a SELECT statement"),
    "stream": dict(choices=list(STREAMS)),
    "query": dict(
        choices=sorted(QUERIES), metavar="QUERY", help="one of the queries below"
    ),
    "table": dict(help="the table's name"),
}

_COMMANDS: dict[str, tuple[Callable[[SparkSession, Namespace], None], str]] = {
    "load": (
        _load,
        "--input --warehouse --run-date --register --min-rows --on-fail --now",
    ),
    "backfill": (
        _backfill,
        "--input --warehouse --run-date --register --min-rows --on-fail --now",
    ),
    "refresh": (
        _refresh,
        "--input --warehouse --run-date --register --min-rows --on-fail",
    ),
    "watch": (_watch, "--input --warehouse --min-rows --on-fail --every"),
    "load-zones": (_load_zones, "--input --warehouse"),
    "extract": (_extract, "table --connection --warehouse --into --key --partitions"),
    "build-trips": (_build_trips, "--source --warehouse"),
    "build-orders": (_build_orders, "--source --warehouse"),
    "update-fact": (_update_fact, "--source --warehouse --full-refresh --prune-by"),
    "refresh-mart": (_refresh_mart, "--source --warehouse"),
    "nightly": (_nightly, "--source --warehouse --now --warn-hours --error-hours"),
    "update-revenue": (_update_revenue, "--source --warehouse"),
    "snapshot": (_snapshot, "--source --warehouse"),
    "snapshot-values": (_snapshot_values, "--source --warehouse --run-no"),
    "check": (_check, "--warehouse --offenders"),
    "audit-keys": (_audit_keys, "--warehouse"),
    "freshness": (_freshness, "--source --now --warn-hours --error-hours"),
    "log-run": (_log_run, "--warehouse --run-date --status --now"),
    "stream": (_stream, "stream --source --warehouse --every"),
    "query": (_query, "query --source --output --format --partition-by"),
    "sql": (_sql, "statement --warehouse --output --format --partition-by"),
    "compact": (_compact, "table --warehouse"),
    "stale-files": (_stale_files, "table --warehouse"),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="starloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, option_names) in _COMMANDS.items():
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=summary,
            epilog=_format_query_list() if handler is _query else None,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for option in option_names.split():
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def _format_query_list() -> str:
    return "\n".join(
        f"{name}\n    {inspect.getdoc(query)}" for name, query in QUERIES.items()
    )
