"""Data quality and referential integrity checks for a built warehouse."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from starloom.concurrency import run_concurrently
from starloom.operators.checks import (
    Check,
    CheckKind,
    build_check_report,
    build_foreign_key_report,
    group_checks_by_scan,
    find_candidate_failures,
)
from starloom.storage.scratch import scratch_scope
from starloom.storage.warehouse import Warehouse

TRIP_AMOUNT_COLUMNS = ("fare_amount", "tip_amount", "total_amount")

_PRIMARY_KEYS = {
    "clean_trips": "trip_id",
    "incremental_trip_fact": "trip_id",
    "daily_revenue": "pickup_date",
    "long_trip_revenue": "pickup_date",
    "order_fact": "order_id",
}

DECLARED_CHECKS = (
    *[
        Check(relation, CheckKind.UNIQUE, key)
        for relation, key in _PRIMARY_KEYS.items()
    ],
    *[
        Check(relation, CheckKind.NOT_NULL, key)
        for relation, key in _PRIMARY_KEYS.items()
    ],
    Check("clean_trips", CheckKind.NOT_NULL, "passenger_count"),
    Check("clean_trips", CheckKind.NOT_NULL, "trip_distance"),
    Check("clean_trips", CheckKind.NOT_NULL, "fare_amount"),
    Check("clean_trips", CheckKind.NON_NEGATIVE, "amounts", TRIP_AMOUNT_COLUMNS),
    Check("delivered_orders", CheckKind.NOT_NULL, "payment_value"),
    Check("delivered_orders", CheckKind.NOT_NULL, "price"),
    Check("order_fact", CheckKind.NON_NEGATIVE, "payment_value"),
)

# Maps each fact table to its foreign keys and the dimension tables they reference.
FOREIGN_KEYS: Mapping[str, Mapping[str, str]] = {
    "trip_fact": {"date_id": "trip_date_dimension"},
    "order_fact": {
        "customer_id": "customer_dimension",
        "product_id": "product_dimension",
        "date_id": "order_date_dimension",
    },
}

CHECKED_RELATIONS = {check.relation for check in DECLARED_CHECKS}
FOREIGN_KEY_RELATIONS = {
    name for fact, keys in FOREIGN_KEYS.items() for name in (fact, *keys.values())
}


def check_warehouse(
    warehouse: Warehouse,
    views: Mapping[str, DataFrame],
    checks: Sequence[Check] = DECLARED_CHECKS,
) -> DataFrame:
    """Run checks on the stored tables and staging views, and count the failures per check."""
    return build_check_report(_read_checked_relations(warehouse, views, checks), checks)


def store_failed_rows(
    warehouse: Warehouse,
    views: Mapping[str, DataFrame],
    failure_store: Warehouse,
    checks: Sequence[Check] = DECLARED_CHECKS,
) -> None:
    """Overwrite each check's failure table with its failed rows, even if there are none.

    All row-level checks on a relation share a single scan.
    """
    spark = warehouse.spark
    relations = _read_checked_relations(warehouse, views, checks)

    def store_group_failures(group: Sequence[Check]) -> None:
        candidates = find_candidate_failures(relations[group[0].relation], group)
        run_concurrently(
            spark, *[partial(replace_table, check, candidates) for check in group]
        )

    def replace_table(check: Check, candidates: DataFrame) -> None:
        failure_store.table(get_failure_table_name(check)).replace(
            check.offending_rows(candidates)
        )

    with scratch_scope():
        run_concurrently(
            spark,
            *[
                partial(store_group_failures, group)
                for group in group_checks_by_scan(checks)
            ],
        )


def get_failure_table_name(check: Check) -> str:
    """Return the name of a check's failure table, such as `order_fact_unique_order_id`."""
    return f"{check.relation}_{check.kind}_{check.column}"


def count_failures_by_key(
    failure_store: Warehouse, checks: Sequence[Check] = DECLARED_CHECKS
) -> DataFrame:
    """Count each check's stored failed rows, grouped by the relation's key cast to a string."""
    key_columns = _PRIMARY_KEYS | {"delivered_orders": "order_id"}
    failures_per_check = [
        failure_store.read(get_failure_table_name(check)).select(
            lit(check.relation).alias("relation"),
            lit(check.kind.value).alias("check_name"),
            lit(check.column).alias("column_name"),
            col(key_columns[check.relation]).cast("string").alias("key_value"),
        )
        for check in checks
    ]
    failures = reduce(DataFrame.union, failures_per_check)
    return failures.groupBy(*failures.columns).agg(count("*").alias("offending_rows"))


def audit_foreign_keys(warehouse: Warehouse) -> DataFrame:
    """Count null and orphaned values for each foreign key in the stored fact tables."""
    trip_report, order_report = (
        build_foreign_key_report(
            fact,
            warehouse.read(fact),
            {key: warehouse.read(dimension) for key, dimension in keys.items()},
        )
        for fact, keys in FOREIGN_KEYS.items()
    )
    return trip_report.unionByName(order_report)


def _read_checked_relations(
    warehouse: Warehouse, views: Mapping[str, DataFrame], checks: Sequence[Check]
) -> dict[str, DataFrame]:
    names = {check.relation for check in checks}
    return {
        name: views[name] if name in views else warehouse.read(name) for name in names
    }
