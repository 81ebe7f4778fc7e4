"""Estimate the taxi tariff with a regression that is robust to flat fares and meter errors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from starloom.learning.huber import HuberFit, fit_huber
from starloom.sources.tables import create_inline_table

MAX_PLAUSIBLE_MILES = 100
PLAUSIBLE_MINUTES = (1, 180)

_TARIFF_SCHEMA = StructType(
    [
        StructField("trips_used", LongType()),
        StructField("base_fare", DoubleType()),
        StructField("per_mile", DoubleType()),
        StructField("per_minute", DoubleType()),
        StructField("mean_loss", DoubleType()),
    ]
)


def filter_plausible_trips(trips: DataFrame) -> DataFrame:
    """Return the clean trips whose distance and duration are within plausible bounds."""
    return trips.filter(
        (col("trip_distance") <= MAX_PLAUSIBLE_MILES)
        & col("trip_duration_min").between(*PLAUSIBLE_MINUTES)
    )


def fit_tariff(trips: DataFrame) -> HuberFit | None:
    """Fit a base fare plus per-mile and per-minute rates. Return None if no trips are plausible."""
    return fit_huber(
        filter_plausible_trips(trips),
        "fare_amount",
        ["trip_distance", "trip_duration_min"],
    )


def build_tariff_table(trips: DataFrame) -> DataFrame:
    """Return the fitted tariff as a single row, with the training trip count and mean loss."""
    fit = fit_tariff(trips)
    values = [fit.rows, *fit.coefficients, fit.mean_loss] if fit else [0]
    row = dict(zip(_TARIFF_SCHEMA.fieldNames(), values, strict=False))
    return create_inline_table(trips.sparkSession, [row], _TARIFF_SCHEMA)
