"""Example-based tests for the data quality checks."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.errors import AnalysisException

from starloom.history import nightly
from starloom.operators import checks
from starloom.operators.checks import Check, CheckKind
from starloom.quality import queries
from starloom.quality.loads import freshness
from starloom.quality.warehouse import get_failure_table_name, store_failed_rows
from starloom.schemas import RAW_ORDERS, RAW_TRIPS
from tests.support.comparing import collect_sorted_rows
from tests.support.rows import (
    parse_timestamp,
    make_source_df,
    order,
    trip,
    write_source,
)
from tests.support.stopping import stopped_before_changing

NOW = parse_timestamp("2024-03-10 08:00")


@pytest.fixture
def rows(spark):
    values = [
        (1, 0, None),
        (1, -1, None),
        (2, None, -1),
        (None, None, None),
        (None, 1, 1),
    ]
    return spark.createDataFrame(values, "key int, fare int, tip int")


def test_checks_return_failed_rows(rows):
    assert collect_sorted_rows(checks.find_duplicates(rows, "key")) == [(1, 2)]
    assert checks.find_nulls(rows, "key").count() == 2
    assert collect_sorted_rows(checks.find_negatives(rows, "key", ["fare", "tip"])) == [
        (1, -1, None),
        (2, None, -1),
    ]


def test_failing_check_does_not_stop_other_checks(rows):
    declared_checks = [
        Check("rows", CheckKind.UNIQUE, "key"),
        Check("rows", CheckKind.UNIQUE, "fare"),
        Check("rows", CheckKind.NOT_NULL, "tip"),
        Check("rows", CheckKind.NON_NEGATIVE, "amounts", ("fare", "tip")),
    ]
    assert collect_sorted_rows(
        checks.build_check_report({"rows": rows}, declared_checks)
    ) == [
        ("rows", "non_negative", "amounts", 2, "fail"),
        ("rows", "not_null", "tip", 3, "fail"),
        ("rows", "unique", "fare", 0, "pass"),
        ("rows", "unique", "key", 1, "fail"),
    ]


def test_each_check_stores_failed_rows_including_nulls_and_duplicates(warehouse, rows):
    declared_checks = [
        Check("rows", CheckKind.UNIQUE, "key"),
        Check("rows", CheckKind.NOT_NULL, "key"),
        Check("rows", CheckKind.NOT_NULL, "tip"),
        Check("rows", CheckKind.NON_NEGATIVE, "amounts", ("fare", "tip")),
    ]
    for df, expected_counts in [
        (rows.union(rows), [6, 4, 6, 4]),
        (rows.limit(0), [0, 0, 0, 0]),
    ]:
        store_failed_rows(warehouse, {"rows": df}, warehouse, declared_checks)
        stored_rows = [
            collect_sorted_rows(warehouse.read(get_failure_table_name(check)))
            for check in declared_checks
        ]
        assert stored_rows == [
            collect_sorted_rows(check.offending_rows(df)) for check in declared_checks
        ]
        assert list(map(len, stored_rows)) == expected_counts


def test_missing_column_does_not_stop_other_checks_storing_failed_rows(warehouse, rows):
    declared_checks = [
        Check("rows", CheckKind.NOT_NULL, "toll"),
        Check("rows", CheckKind.NOT_NULL, "tip"),
    ]
    with pytest.raises(AnalysisException, match="toll"):
        store_failed_rows(warehouse, {"rows": rows}, warehouse, declared_checks)
    assert warehouse.read("rows_not_null_tip").count() == 3


def test_null_and_orphaned_foreign_keys_are_counted_separately(spark, rows):
    dimensions = {
        "key": spark.sql("SELECT explode(array(2, 2, 3)) AS key"),
        "tip": rows,
    }
    report_df = checks.build_foreign_key_report("fact", rows, dimensions)
    assert collect_sorted_rows(report_df) == [
        ("fact", "key", 5, 2, 2),
        ("fact", "tip", 5, 3, 0),
    ]


@pytest.mark.parametrize(
    ("age", "seconds", "status"),
    [
        (timedelta(seconds=-1.5), -1, "pass"),
        (timedelta(hours=6), 21_600, "pass"),
        (timedelta(hours=6, microseconds=1), 21_600, "warn"),
        (timedelta(hours=24), 86_400, "warn"),
        (timedelta(hours=24, seconds=1), 86_401, "error"),
    ],
)
def test_freshness_uses_exact_age_of_latest_load(spark, age, seconds, status):
    raw_df = make_source_df(
        spark,
        RAW_TRIPS,
        [trip(1), trip(2, loaded_at=NOW - age), trip(3, loaded_at=None)],
    )
    assert collect_sorted_rows(freshness(raw_df, NOW)) == [(NOW - age, seconds, status)]


def test_freshness_reports_error_for_empty_table(spark):
    assert collect_sorted_rows(
        freshness(make_source_df(spark, RAW_TRIPS, []), NOW)
    ) == [(None, None, "error")]


def test_invalid_rules_are_rejected():
    with pytest.raises(ValueError, match="on_fail"):
        checks.SizeRule(1, "ignore")
    with pytest.raises(ValueError, match="warn_after"):
        checks.FreshnessLimits(warn_after=timedelta(days=2))


def test_audits_require_only_trips_and_orders(spark, tmp_path):
    write_source(tmp_path, RAW_TRIPS, [trip(1)])
    source_dir = write_source(tmp_path, RAW_ORDERS, [order("a")])
    assert queries.warehouse_check_report(spark, source_dir).count() == 17
    assert queries.star_key_audit(spark, source_dir).count() == 4


def test_nightly_run_skips_stale_trips_reports_failed_checks_and_can_be_rerun(
    spark, warehouse
):
    raw_df = make_source_df(spark, RAW_TRIPS, [trip(1, tip_amount=-1, loaded_at=NOW)])
    assert (
        nightly.run_nightly(warehouse, raw_df, NOW + timedelta(days=2)).status
        == "SKIPPED"
    )
    assert warehouse.table_names() == ["run_log"]
    with stopped_before_changing("daily_revenue"):
        nightly.run_nightly(warehouse, raw_df, NOW)
    result = nightly.run_nightly(warehouse, raw_df, NOW)
    assert [check.column_name for check in result.checks if check.failures] == [
        "amounts"
    ]
    assert collect_sorted_rows(nightly.get_control_totals(warehouse)) == [
        (1, 1, 1, 20, 22)
    ]
    assert collect_sorted_rows(warehouse.read("run_log"), "id", "status") == [
        (1, "SKIPPED"),
        (2, "SUCCESS"),
    ]
