"""Tests for physical plan properties that affect performance on a large cluster."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import col, explode, lit, sequence, spark_partition_id, when

from starloom.catalog import QUERIES
from starloom.history.snapshots import snapshot_trips
from starloom.operators.checks import CheckKind, SizeRule
from starloom.plans import orders, trips
from starloom.plans.staged import (
    read_clean_trips,
    read_delivered_orders,
    read_order_fact,
)
from starloom.quality.warehouse import DECLARED_CHECKS, store_failed_rows
from starloom.schemas import RAW_TRIPS
from tests.support.rows import make_source_df, trip
from tests.support.sessions import settings


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written as Parquet during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, location: str) -> None:
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, location)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_daily_revenue_pushes_down_filters_prunes_columns_and_shuffles_once(
    spark, sample_tables, plan_of
):
    plan = plan_of(trips.daily_revenue(read_clean_trips(spark, sample_tables)))
    assert (
        "GreaterThan(fare_amount,0.00)" in plan
        and "GreaterThan(trip_distance,0.00)" in plan
    )
    assert "dropoff_datetime" not in plan
    assert count_plan_nodes(plan, "Exchange") == 1


def test_fact_tables_are_not_shuffled(spark, sample_tables, plan_of):
    assert (
        count_plan_nodes(
            plan_of(trips.build_trip_fact(read_clean_trips(spark, sample_tables))),
            "Exchange",
        )
        == 0
    )
    plan = plan_of(read_order_fact(spark, sample_tables))
    assert count_plan_nodes(plan, "Exchange") == 0 and "review_comment" not in plan


def test_order_fact_does_not_broadcast_above_threshold(
    spark, sample_tables, plan_of, as_if_large
):
    assert "Broadcast" not in plan_of(read_order_fact(spark, sample_tables))


def test_large_order_fact_uses_three_scans_and_two_joins(
    spark, sample_tables, written_plans, as_if_large
):
    QUERIES["order_fact"](spark, sample_tables)
    plans = "".join(written_plans)
    assert (
        plans.count("EqualTo(order_status,delivered)") == 3
        and plans.count("SortMergeJoin") == 2
    )


def test_order_fact_splits_skewed_product_key_across_partitions(
    spark, sample_tables, as_if_large
):
    delivered_df = read_delivered_orders(spark, sample_tables)
    skewed_df = delivered_df.withColumn("product_id", when(col("price") > 0, "hot"))
    fact_df = orders.order_fact(
        skewed_df,
        orders.build_customer_dimension(skewed_df),
        orders.build_product_dimension(skewed_df),
    )
    small_partition_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with settings(spark, small_partition_conf):
        partition_ids = fact_df.withColumn("task", spark_partition_id()).toPandas().task
    assert partition_ids.value_counts(normalize=True).max() < 0.3


def test_row_checks_store_failed_rows_with_one_scan_per_view(
    spark, sample_tables, warehouse, written_plans
):
    views = {
        "clean_trips": read_clean_trips(spark, sample_tables),
        "delivered_orders": read_delivered_orders(spark, sample_tables),
    }
    view_checks = [check for check in DECLARED_CHECKS if check.relation in views]
    row_checks = [check for check in view_checks if check.kind != CheckKind.UNIQUE]
    store_failed_rows(warehouse, views, warehouse, row_checks)
    assert len(warehouse.table_names()) == 7
    for view_filter in (r"passenger_count#\d+ > 0", r"order_status#\d+ = delivered"):
        assert (
            len([plan for plan in written_plans if re.search(view_filter, plan)]) == 1
        )


def test_small_snapshot_does_not_shuffle_unaffected_trip_versions(
    spark, warehouse, written_plans
):
    trip_ids = explode(sequence(lit(0).cast("long"), lit(50_000)))
    snapshot_trips(
        warehouse,
        make_source_df(spark, RAW_TRIPS, [trip(0)]).withColumn("trip_id", trip_ids),
    )
    written_plans.clear()
    snapshot_trips(
        warehouse, make_source_df(spark, RAW_TRIPS, [trip(7, loaded_at="2030-01-01")])
    )
    lookup_plan, versioning_plan, rewrite_plan = written_plans
    assert "SortMergeJoin" not in lookup_plan + versioning_plan + rewrite_plan
    assert re.search("BroadcastHashJoin .*LeftSemi", lookup_plan)
    assert "Exchange" not in rewrite_plan.partition("LeftAnti")[0]


def test_each_line_is_split_and_parsed_once(spark, sample_tables, plan_of):
    plan = plan_of(QUERIES["parse_trip_records"](spark, sample_tables))
    assert (
        plan.count("split(line_text") == 1 and plan.count("RLIKE(pickup_datetime") == 1
    )


def test_top_products_per_category_applies_partial_limit_before_shuffle(
    spark, sample_tables, plan_of
):
    plan = plan_of(QUERIES["top_products_per_category"](spark, sample_tables))
    assert "row_number(), 10, Partial" in plan


@pytest.mark.parametrize(
    "name",
    ["trips_as_of", "missed_load_days", "row_count_gate", "peak_concurrent_trips"],
)
def test_range_and_rule_matching_avoids_cross_joins(
    spark, sample_tables, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, sample_tables))
    assert not re.search("CartesianProduct|NestedLoop|EvalPython", plan)
