"""Example-based tests for the warehouse models and the builds that materialize them."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit
from starloom.plans import build, orders, queries, trips
from starloom.schemas import RAW_ORDERS, RAW_TRIPS, TAXI_ZONES
from tests.support.comparing import connect, collect_sorted_rows
from tests.support.rows import make_source_df, order, trip, write_source
from tests.support.stopping import stopped_before_changing

_COLUMNS = [
    "pickup_datetime",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "total_amount",
]
_VALUES = [
    ("2024-01-06 10:00:00", 1, 5, 16, 2.3, 18.3),
    ("2024-01-06 23:59:59", 2, 10, 30, 0, 30),
    ("2024-01-07 00:00:00", 1, 10.01, 40, 10, 50),
    ("2024-01-08 08:00:00", 1, 1, 6, 1, 7),
    ("2024-01-08 09:00:00", 1, 2, 5, -1, 4),
    ("2024-01-09 10:00:00", 0, 3, 10, 1, 11),
    ("2024-01-09 11:00:00", 1, 3, 0, 1, 1),
    ("2024-01-09 12:00:00", 1, None, 10, 1, 11),
    (None, 1, 2, 10, None, 10),
]
TRIPS = [
    trip(n, **dict(zip(_COLUMNS, row, strict=True)))
    for n, row in enumerate(_VALUES, start=1)
]


@pytest.fixture
def source_dir(tmp_path) -> str:
    write_source(
        tmp_path / "source", TAXI_ZONES, [{"zone_id": 1, "zone_name": "Harbour"}]
    )
    return write_source(tmp_path / "source", RAW_TRIPS, TRIPS)


def test_clean_trips_computes_tip_percentage(spark):
    raw_df = make_source_df(spark, RAW_TRIPS, [trip(1, fare_amount=100, tip_amount=20)])
    assert collect_sorted_rows(
        trips.clean_trips(raw_df), "trip_id", "tip_percentage"
    ) == [(1, 20.0)]


def test_trip_filters_use_exclusive_bounds_and_reject_nulls(spark, source_dir):
    clean_rows = collect_sorted_rows(
        queries.clean_trips(spark, source_dir), "trip_id", "tip_percentage"
    )
    assert clean_rows == [
        (1, 14.38),
        (2, 0.0),
        (3, 25.0),
        (4, 16.67),
        (5, -20.0),
        (9, None),
    ]
    strict_df = queries.clean_trips_strict(spark, source_dir)
    assert collect_sorted_rows(strict_df, "trip_id") == [(1,), (2,), (3,), (9,)]
    assert collect_sorted_rows(
        queries.clean_trips_strict(spark, source_dir, 2, 30), "trip_id"
    ) == [(3,)]
    assert collect_sorted_rows(queries.long_trips(spark, source_dir), "trip_id") == [
        (3,)
    ]


def test_daily_revenue_sorts_by_date_descending_with_nulls_first(spark, source_dir):
    assert [
        tuple(row) for row in queries.daily_revenue(spark, source_dir).collect()
    ] == [
        (None, 1, 10, 2, None),
        (date(2024, 1, 8), 2, 11, Decimal("1.50"), Decimal("-1.67")),
        (date(2024, 1, 7), 1, 50, Decimal("10.01"), 25),
        (date(2024, 1, 6), 2, Decimal("48.30"), Decimal("7.50"), Decimal("7.19")),
    ]


def test_long_trip_revenue_sums_fares_not_totals(spark, source_dir):
    revenue_df = queries.long_trip_revenue(spark, source_dir)
    assert collect_sorted_rows(revenue_df) == [(date(2024, 1, 7), 1, 40, 10.01)]


def test_delivered_orders_preserves_extra_columns(spark, tmp_path):
    rows = [
        order("paid", payment_value=99),
        order("no freight", freight_value=None),
        order("unpaid", payment_value=None),
        order("capital", order_status="Delivered"),
    ]
    raw_df = make_source_df(spark, RAW_ORDERS, rows).withColumn("seller", lit("s1"))
    raw_df.write.parquet(str(tmp_path / "raw_orders.parquet"))
    queries.delivered_orders(spark, str(tmp_path))
    view_df = spark.sql(
        "SELECT order_id, seller, total_order_value FROM delivered_orders"
    )
    assert collect_sorted_rows(view_df) == [
        ("no freight", "s1", None),
        ("paid", "s1", 12),
    ]


def test_order_fact_fans_out_on_duplicate_dimension_keys(spark):
    rows = [
        order("a"),
        order("b", customer_city=None, product_category_name_english="toys"),
        order("c", customer_id=None),
        order("d", customer_id=None, customer_city="south", product_id=None),
    ]
    delivered_df = orders.delivered_orders(make_source_df(spark, RAW_ORDERS, rows))
    dimensions = orders.build_customer_dimension(
        delivered_df
    ), orders.build_product_dimension(delivered_df)
    fact_df = orders.order_fact(delivered_df, *dimensions)
    assert collect_sorted_rows(fact_df.groupBy("order_id").count()) == [
        ("a", 4),
        ("b", 4),
        ("c", 2),
        ("d", 1),
    ]


def test_interrupted_order_build_preserves_existing_fact_and_can_be_rerun(
    spark, warehouse
):
    build.build_order_star(warehouse, make_source_df(spark, RAW_ORDERS, [order("old")]))
    new_orders_df = make_source_df(spark, RAW_ORDERS, [order("new")])
    with stopped_before_changing("order_fact"):
        build.build_order_star(warehouse, new_orders_df)
    assert collect_sorted_rows(warehouse.read("order_fact"), "order_id") == [("old",)]
    build.build_order_star(warehouse, new_orders_df)
    assert collect_sorted_rows(warehouse.read("order_fact"), "order_id") == [("new",)]
