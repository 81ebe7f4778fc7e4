"""Trip anomaly scoring, to catch data errors that the validation rules miss.

Each trip is described by signals that have a narrow range on normal trips, such as the actual fare
relative to the tariff. Each signal's baseline range is estimated from quantiles, which are robust
to outliers. A trip's score is its highest signal score, so it can always be traced to one signal.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asinh,
    coalesce,
    col,
    greatest,
    lit,
    percentile_approx,
    when,
)

from starloom.concurrency import run_concurrently
from starloom.functions.amounts import safe_divide
from starloom.functions.dates import MINUTE, elapsed
from starloom.learning.duration import fit_duration
from starloom.learning.tariff import fit_tariff
from starloom.plans.trips import is_valid_trip
from starloom.schemas import RAW_TRIPS

# Lower bound, median and upper bound over valid trips. A score of 1 marks the edge of this range.
BASELINE_QUANTILES = [0.025, 0.5, 0.975]
ANOMALY_THRESHOLD = 3.0


class _Signal(NamedTuple):
    value: Column
    # Minimum scale, so that tiny deviations in near-constant signals are not flagged.
    resolution: float


def score_trips(
    raw_trips: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return each trip's `anomaly_score` and `main_signal`, with anomaly and validity flags."""
    valid_trips = raw_trips.filter(is_valid_trip())
    signals = _build_signals(valid_trips)
    is_valid = coalesce(is_valid_trip(), lit(False)).alias("is_valid")
    signal_values = raw_trips.select(
        "trip_id",
        is_valid,
        *[signal.value.cast("double").alias(name) for name, signal in signals.items()],
    )
    quantiles = [
        percentile_approx(name, BASELINE_QUANTILES, 1000).alias(name)
        for name in signals
    ]
    baselines = signal_values.filter("is_valid").agg(*quantiles).first()
    scored = signal_values.withColumns(
        {
            name: _score(col(name), baselines[name], s.resolution)
            for name, s in signals.items()
        }
    ).withColumn("anomaly_score", greatest(*signals))
    score = col("anomaly_score")
    return scored.select(
        "trip_id",
        score,
        coalesce(*[when(col(name) == score, name) for name in signals]).alias(
            "main_signal"
        ),
        (score > threshold).alias("is_anomaly"),
        "is_valid",
    )


def _build_signals(valid_trips: DataFrame) -> dict[str, _Signal]:
    fare = col("fare_amount")
    tip = col("tip_amount")
    minutes = col("trip_duration_min")
    pickup = col("pickup_datetime")
    tariff, expected_minutes = run_concurrently(
        valid_trips.sparkSession,
        partial(fit_tariff, valid_trips),
        partial(fit_duration, valid_trips),
    )
    expected_fare = tariff.prediction() if tariff else fare
    null_count = sum(col(name).isNull().cast("int") for name in RAW_TRIPS.columns)
    # asinh is a log-like transform that is also defined for zero and negative values.
    return {
        "fare": _Signal(asinh(fare) - asinh(expected_fare), 0.2),
        "duration": _Signal(asinh(minutes) - asinh(expected_minutes), 0.2),
        "distance": _Signal(asinh("trip_distance"), 0.2),
        "tip": _Signal(safe_divide(tip, fare), 0.02),
        "extras": _Signal(col("total_amount") - fare - tip, 1),
        "passengers": _Signal(col("passenger_count"), 1),
        "clock": _Signal(elapsed(pickup, col("dropoff_datetime"), MINUTE) - minutes, 1),
        "load_delay": _Signal(
            elapsed(pickup, col("loaded_at"), timedelta(hours=1)), 24
        ),
        "missing_values": _Signal(null_count, 0.5),
    }


def _score(value: Column, baseline: list[float] | None, resolution: float) -> Column:
    """Return the distance from the median, scaled by the baseline's spread on that side."""
    if baseline is None:
        return lit(0.0)
    lower, median, upper = baseline
    upper_scale = max(upper - median, resolution)
    lower_scale = max(median - lower, resolution)
    return greatest((value - median) / upper_scale, (median - value) / lower_scale)
