"""Predict trip duration from features available at pickup: distance, hour and day of week.

Traffic has a multiplicative effect on duration, and longer trips use faster roads. Log duration is
therefore modelled as a quadratic in log distance, plus hour and weekday effects.
"""

from __future__ import annotations

from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, get, lit, log

from starloom.functions.amounts import clamp
from starloom.functions.dates import day_of_week, timestamp_ntz_literal
from starloom.learning.tariff import MAX_PLAUSIBLE_MILES, PLAUSIBLE_MINUTES

# Prior pace, typical of city traffic. The fit shrinks toward it when training data is sparse.
DEFAULT_MINUTES_PER_MILE = 5.0

# Slices of the coefficient vector for the distance, hour and weekday terms.
_CURVE = slice(0, 3)
_HOURS = slice(3, 27)
_WEEKDAYS = slice(27, 34)

# A log-duration residual of this size in the initial fit halves a trip's weight in the refit.
_OUTLIER_SCALE = 0.5
_MIN_MILES = 0.05


def predict_durations(trips: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on trips picked up before `cutoff` and predict minutes for those at or after it."""
    is_before_cutoff = col("pickup_datetime") < timestamp_ntz_literal(cutoff)
    prediction = fit_duration(trips.filter(is_before_cutoff)).alias("predicted_minutes")
    return trips.filter(~is_before_cutoff).select(
        "trip_id", "trip_duration_min", prediction
    )


def fit_duration(trips: DataFrame) -> Column:
    """Fit on clean trips with a plausible duration and return the prediction expression."""
    is_labelled = col("trip_duration_min").between(*PLAUSIBLE_MINUTES)
    training_data = trips.filter(is_labelled & col("pickup_datetime").isNotNull())
    initial_fit = _fit_weighted_ridge(training_data, lit(1.0))
    scaled_residual = (
        log("trip_duration_min") - _predict_log_minutes(initial_fit)
    ) / _OUTLIER_SCALE
    robust_fit = _fit_weighted_ridge(
        training_data, 1 / (1 + scaled_residual * scaled_residual)
    )
    return clamp(exp(_predict_log_minutes(robust_fit)), *PLAUSIBLE_MINUTES)


def _fit_weighted_ridge(training_data: DataFrame, weight: Column) -> np.ndarray:
    """Fit a weighted ridge regression from normal-equation sums per hour of week (168 rows)."""
    powers = [col("weight")]
    for _ in range(4):
        powers.append(powers[-1] * col("log_miles"))
    hourly_moments = (
        training_data.withColumns({"weight": weight, "log_miles": _log_miles()})
        .groupBy(F.hour("pickup_datetime"), day_of_week("pickup_datetime"))
        .agg(
            array(*map(F.sum, powers)),
            array(*[F.sum(power * log("trip_duration_min")) for power in powers[:3]]),
        )
    )
    # The prior has the weight of one trip per coefficient, so hours without trips are solvable.
    normal_matrix = np.eye(_WEEKDAYS.stop)
    rhs = np.zeros(_WEEKDAYS.stop)
    rhs[_CURVE] = np.log(DEFAULT_MINUTES_PER_MILE), 1, 0
    for hour, weekday, moments, label_moments in hourly_moments.collect():
        # Within a group, the hour and weekday indicators are constant, like the intercept.
        terms = np.eye(_WEEKDAYS.stop, 3)
        terms[_HOURS][hour, 0] = terms[_WEEKDAYS][weekday, 0] = 1
        normal_matrix += (
            terms @ np.array([moments[row : row + 3] for row in range(3)]) @ terms.T
        )
        rhs += terms @ label_moments
    return np.linalg.solve(normal_matrix, rhs)


def _log_miles() -> Column:
    return log(
        clamp(col("trip_distance").cast("double"), _MIN_MILES, MAX_PLAUSIBLE_MILES)
    )


def _predict_log_minutes(coefficients: np.ndarray) -> Column:
    intercept, linear, quadratic = coefficients[_CURVE].tolist()
    hour_effect = get(lit(coefficients[_HOURS].tolist()), F.hour("pickup_datetime"))
    weekday_effect = get(
        lit(coefficients[_WEEKDAYS].tolist()), day_of_week("pickup_datetime")
    )
    return (
        intercept
        + (linear + quadratic * _log_miles()) * _log_miles()
        + hour_effect
        + weekday_effect
    )
