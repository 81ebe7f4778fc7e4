"""Tests for the ML models using brute-force baselines, holdout accuracy and degenerate inputs."""

from __future__ import annotations

from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, upper, when, year

from starloom.functions.dates import timestamp_ntz_literal
from starloom.learning import (
    anomalies,
    duration,
    forecast,
    huber,
    lateness,
    queries,
    segments,
    tariff,
)
from starloom.plans.orders import PURCHASED_AT
from starloom.plans.staged import read_clean_trips, read_delivered_orders
from starloom.schemas import RAW_ORDERS, RAW_TRIPS
from starloom.sources.tables import read_source
from tests.support.comparing import collect_sorted_rows, run_sql
from tests.support.rows import make_source_df, order, trip


def get_plausible_trips(source_dir: str) -> pd.DataFrame:
    rows = run_sql(
        """
        SELECT trip_id, trip_distance::DOUBLE, trip_duration_min::DOUBLE, fare_amount::DOUBLE
        FROM ${clean_trips}
        WHERE trip_distance <= 100 AND trip_duration_min BETWEEN 1 AND 180
        """,
        source_dir,
    )
    return pd.DataFrame(
        rows, columns=["trip_id", "miles", "minutes", "fare"]
    ).set_index("trip_id")


def collect_as_dict(df: DataFrame, key_col: str, value_col: str) -> dict:
    return dict(collect_sorted_rows(df, key_col, value_col))


@pytest.mark.parametrize("seed", [1, 2])
def test_tariff_fit_is_robust_to_fare_outliers(spark, seed):
    rng = np.random.default_rng(seed)
    miles = rng.integers(1, 900, 10) / 100
    minutes = rng.integers(1, 60, 10)
    fares = np.where(
        np.arange(10) < 4, 9_999_999_999, 3 + 2 * miles + minutes / 2
    ).round(2)
    rows = [
        trip(
            n,
            trip_distance=miles[n],
            trip_duration_min=minutes[n],
            fare_amount=fares[n],
        )
        for n in range(10)
    ]
    # The minimum MAE, an upper bound on the loss, is attained by a plane through three trips.
    design = np.column_stack([np.ones(10), miles, minutes])
    planes = [
        np.linalg.lstsq(design[[*t]], fares[[*t]])[0]
        for t in combinations(range(10), 3)
    ]
    min_mae = min(np.abs(fares - design @ plane).mean() for plane in planes)
    assert (
        tariff.fit_tariff(make_source_df(spark, RAW_TRIPS, rows)).mean_loss
        <= min_mae * 1.001
    )


def test_tariff_fit_raises_when_not_converged(spark, sample_tables, monkeypatch):
    monkeypatch.setattr(huber, "MAX_PASSES", 1)
    with pytest.raises(ArithmeticError, match="unproven"):
        queries.robust_fare_tariff(spark, sample_tables)


def test_tariff_handles_identical_trips_and_empty_input(spark):
    fitted = tariff.build_tariff_table(
        make_source_df(spark, RAW_TRIPS, [trip(1), trip(2)])
    ).first()
    assert (
        fitted.base_fare + 5 * fitted.per_mile + 30 * fitted.per_minute
        == pytest.approx(20)
    )
    null_tariff_df = tariff.build_tariff_table(make_source_df(spark, RAW_TRIPS, []))
    assert collect_sorted_rows(null_tariff_df) == [(0, None, None, None, None)]


@pytest.mark.parametrize(
    "distances", [[], [2, 2], [1, 1, 9], [1] * 300 + [1.01, 1.02, 1.03, 99]]
)
def test_low_cardinality_input_gets_one_segment_per_distinct_trip(spark, distances):
    rows = [trip(n, trip_distance=distance) for n, distance in enumerate(distances)]
    implausible_rows = [
        trip(-1, trip_distance=100.01),
        trip(-2, trip_duration_min=None),
    ]
    trips_df = make_source_df(spark, RAW_TRIPS, rows + implausible_rows)
    ranks = [sorted(set(distances)).index(distance) + 1 for distance in distances]
    assert collect_sorted_rows(segments.segment_trips(trips_df)) == list(
        enumerate(ranks)
    )


def test_duration_predictions_do_not_leak_post_trip_data(spark, awkward_tables):
    trips_df = read_clean_trips(spark, awkward_tables)
    cutoff = queries.DURATION_CUTOFF
    is_training = col("pickup_datetime") < timestamp_ntz_literal(cutoff)
    post_trip_cols = [
        "trip_duration_min",
        "dropoff_datetime",
        "fare_amount",
        "total_amount",
    ]
    masked_df = trips_df.withColumns(
        {c: when(is_training, col(c)) for c in post_trip_cols}
    )
    predictions, masked_predictions = (
        collect_as_dict(
            duration.predict_durations(df, cutoff), "trip_id", "predicted_minutes"
        )
        for df in (trips_df, masked_df)
    )
    assert masked_predictions == pytest.approx(predictions)
    assert all(1 <= minutes <= 180 for minutes in predictions.values())


def test_duration_falls_back_to_default_pace_without_training_data(spark):
    trips_df = make_source_df(
        spark, RAW_TRIPS, [trip(1, pickup_datetime=queries.DURATION_CUTOFF)]
    )
    predicted = (
        duration.predict_durations(trips_df, queries.DURATION_CUTOFF)
        .first()
        .predicted_minutes
    )
    assert predicted == pytest.approx(5 * duration.DEFAULT_MINUTES_PER_MILE)


def test_lateness_model_meets_minimum_roc_auc(spark, sample_tables):
    scores_pdf = queries.late_delivery_model(spark, sample_tables).dropna().toPandas()
    is_late = scores_pdf.is_late_delivery.astype(bool)
    ranks = scores_pdf.late_probability.rank()
    roc_auc = (ranks[is_late].mean() - (is_late.sum() + 1) / 2) / (~is_late).sum()
    assert roc_auc >= 0.70


def test_lateness_scores_do_not_leak_reviews_or_holdout_labels(spark, awkward_tables):
    orders_df = read_delivered_orders(spark, awkward_tables)
    cutoff = queries.LATENESS_CUTOFF
    scores = collect_as_dict(
        lateness.score_lateness(orders_df, cutoff), "order_id", "late_probability"
    )
    masked_label = when(~col("order_id").isin(list(scores)), col("is_late_delivery"))
    masked_df = orders_df.withColumn("is_late_delivery", masked_label).drop(
        "review_score", "review_comment"
    )
    masked_scores = collect_as_dict(
        lateness.score_lateness(masked_df, cutoff), "order_id", "late_probability"
    )
    assert masked_scores == pytest.approx(scores, abs=1e-4)
    assert all(0 <= probability <= 1 for probability in scores.values())


def test_lateness_falls_back_to_base_rate_without_late_training_orders(spark):
    rows = [order("a"), order("b"), order("new", order_purchase_timestamp="2024-01-01")]
    scores_df = lateness.score_lateness(
        make_source_df(spark, RAW_ORDERS, rows), queries.LATENESS_CUTOFF
    )
    assert collect_sorted_rows(scores_df) == [("new", False, 0.25)]


def test_forecast_follows_trend_and_weekday_and_ignores_spikes_and_future_data(spark):
    start = date(2024, 3, 4)
    counts_by_day = {-35: 1, -28: 2, -21: 30, -14: 4, -7: 5, 0: 40, 1: 3}
    rows = [
        order(f"{day}-{n}", **{PURCHASED_AT: start + timedelta(day)})
        for day, count in counts_by_day.items()
        for n in range(count)
    ]
    rows.append(
        order("first of its state", customer_state="ZZ", **{PURCHASED_AT: start})
    )
    rows += [
        order(None),
        order("nowhere", customer_state=None),
        order("x", **{PURCHASED_AT: None}),
    ]
    result = collect_sorted_rows(
        forecast.forecast_orders(
            make_source_df(spark, RAW_ORDERS, rows * 2), start, days=8
        )
    )
    assert [row[2] for row in result] == [40, 3, 0, 0, 0, 0, 0, 0]
    weeks = np.arange(-5, 0)
    weights = 2 ** (weeks / forecast.HALF_LIFE_WEEKS)
    slope, level = np.polyfit(weeks, [1, 2, 4, 4, 5], 1, w=np.sqrt(weights))
    assert [row[3] for row in result] == pytest.approx(
        [level, 0, 0, 0, 0, 0, 0, level + slope]
    )


def test_old_orders_affect_forecast(spark, sample_tables):
    orders_df = read_delivered_orders(spark, sample_tables)
    old_df = orders_df.where(year(PURCHASED_AT) == 2022).withColumn(
        "order_id", upper("order_id")
    )
    baseline, augmented = (
        forecast.forecast_orders(df, queries.FORECAST_START)
        .agg(F.sum("forecast_orders"))
        .first()
        for df in (orders_df, orders_df.union(old_df))
    )
    assert augmented[0] != pytest.approx(baseline[0], rel=0.005)


def test_injected_anomalies_are_flagged_with_expected_signal(spark, sample_tables):
    # Synthetic trips that pass validation but each contain one injected anomaly.
    signal_cases = {
        "fare": {"fare_amount": 900, "tip_amount": 90, "total_amount": 991},
        "tip": {"tip_amount": 60, "total_amount": 81},
        "extras": {"total_amount": -22},
        "passengers": {"passenger_count": 96},
        "clock": {"dropoff_datetime": "2024-01-06 09:00"},
        "load_delay": {"loaded_at": "2019-01-01"},
    }
    injected_rows = [
        trip(-n, **changes) for n, changes in enumerate(signal_cases.values(), start=1)
    ]
    raw_df = read_source(spark, sample_tables, RAW_TRIPS).union(
        make_source_df(spark, RAW_TRIPS, injected_rows)
    )
    scores_pdf = anomalies.score_trips(raw_df).toPandas().set_index("trip_id")
    injected_pdf = scores_pdf.loc[[row["trip_id"] for row in injected_rows]]

    assert list(injected_pdf.main_signal) == list(signal_cases)
    assert injected_pdf.is_anomaly.all() and injected_pdf.is_valid.all()
    assert (
        len(scores_pdf) == raw_df.count()
        and np.isfinite(scores_pdf.anomaly_score).all()
    )
    assert scores_pdf[scores_pdf.is_valid].is_anomaly.mean() < 0.03


@pytest.mark.parametrize("tables", ["awkward_tables", "empty_tables"])
def test_every_trip_gets_finite_anomaly_score(spark, request, tables):
    tables = request.getfixturevalue(tables)
    scores_pdf = queries.trip_anomaly_scores(spark, tables).toPandas()
    assert [(len(scores_pdf),)] == run_sql("SELECT count(*) FROM raw_trips", tables)
    assert (
        np.isfinite(scores_pdf.anomaly_score).all()
        and scores_pdf.main_signal.notna().all()
    )
