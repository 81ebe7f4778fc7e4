"""Nightly trip pipeline: check freshness, snapshot, update tables, validate and log the run."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.types import StructType

from starloom.concurrency import run_concurrently
from starloom.functions.amounts import sum_or_zero
from starloom.history.incremental import INCREMENTAL_FACT, update_trip_fact
from starloom.history.snapshots import TRIP_HISTORY, snapshot_trips
from starloom.ingest.run_log import SKIPPED, SUCCESS, RunLogEntry, log_runs
from starloom.operators.checks import FreshnessLimits
from starloom.plans import trips
from starloom.plans.build import create_trip_views
from starloom.quality.loads import TRIP_FRESHNESS_LIMITS, freshness
from starloom.quality.warehouse import DECLARED_CHECKS, check_warehouse
from starloom.schemas import TOTAL
from starloom.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

_NIGHTLY_RELATIONS = ("clean_trips", INCREMENTAL_FACT, "daily_revenue")
_CHECKS = [check for check in DECLARED_CHECKS if check.relation in _NIGHTLY_RELATIONS]


@dataclass(frozen=True)
class NightlyRunResult:
    """Status of a nightly run, with the source freshness and one row per executed check."""

    status: str
    freshness: Row
    checks: list[Row]


def run_nightly(
    warehouse: Warehouse,
    raw: DataFrame,
    now: datetime,
    limits: FreshnessLimits = TRIP_FRESHNESS_LIMITS,
) -> NightlyRunResult:
    """Update the history and fact tables, overwrite daily revenue, validate them and log the run.

    If the source is stale, the run is skipped and only the run log changes. Failed checks are
    reported without a rollback. Each table update is idempotent, so an interrupted run can be
    retried.
    """
    freshness_row = freshness(raw, now, limits).first()
    if freshness_row.status == "error":
        result = NightlyRunResult(SKIPPED, freshness_row, [])
    else:
        daily_revenue = trips.daily_revenue(trips.clean_trips(raw))
        run_concurrently(
            warehouse.spark,
            partial(snapshot_trips, warehouse, raw),
            partial(update_trip_fact, warehouse, raw),
            partial(warehouse.table("daily_revenue").replace, daily_revenue),
        )
        check_results = check_warehouse(warehouse, create_trip_views(raw), _CHECKS)
        result = NightlyRunResult(
            SUCCESS, freshness_row, sorted(check_results.collect())
        )
    for check in result.checks:
        log.log(
            logging.WARNING if check.failures else logging.INFO,
            "Checked: %s",
            check.asDict(),
        )
    log_runs(warehouse, [RunLogEntry(now.date(), result.status, now)])
    return result


def get_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return one row of current row counts and control totals for history, fact and revenue."""

    def read_amounts(table_name: str, amount_col: str) -> DataFrame:
        df = warehouse.table(table_name).read_or_empty(
            StructType().add(amount_col, TOTAL)
        )
        return df.select(
            lit(table_name).alias("table"), col(amount_col).alias("amount")
        )

    in_fact = col("table") == INCREMENTAL_FACT
    in_revenue = col("table") == "daily_revenue"
    return (
        read_amounts(TRIP_HISTORY, "fare_amount")
        .union(read_amounts(INCREMENTAL_FACT, "fare_amount"))
        .union(read_amounts("daily_revenue", "total_revenue"))
        .agg(
            count_if(col("table") == TRIP_HISTORY).alias("history_rows"),
            count_if(in_fact).alias("fact_rows"),
            count_if(in_revenue).alias("revenue_days"),
            sum_or_zero(when(in_fact, col("amount"))).alias("fact_fares"),
            sum_or_zero(when(in_revenue, col("amount"))).alias("total_revenue"),
        )
    )
