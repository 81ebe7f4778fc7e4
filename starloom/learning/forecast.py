"""Forecast daily orders per customer state.

A linear trend is fitted to each state's weekly totals, with recent weeks weighted more heavily.
Weekly forecasts are split into days using weekday seasonality across all states, which is far
more stable than that of a low-volume state.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    explode,
    floor,
    greatest,
    least,
    lit,
    percentile,
    pmod,
    sequence,
    to_date,
    when,
)

from starloom.functions.amounts import zero_if_null, safe_divide
from starloom.plans.orders import PURCHASED_AT
from starloom.storage.scratch import materialize

# Half-life of the exponential decay applied to each week's weight.
HALF_LIFE_WEEKS = 13

# Days above this multiple of their weekday's baseline are treated as sale spikes, not trend.
SALE_SPIKE_FACTOR = 3
# The baseline window extends this many days before and after each day.
BASELINE_WINDOW_DAYS = 56


def forecast_orders(orders: DataFrame, start: date, days: int = 28) -> DataFrame:
    """Forecast `days` days from `start` using only earlier purchases, and include the actuals."""
    daily_orders = materialize(
        orders.dropna(subset=["order_id", "customer_state", PURCHASED_AT])
        .groupBy(
            "customer_state", datediff(to_date(PURCHASED_AT), lit(start)).alias("day")
        )
        .agg(count_distinct("order_id").alias("orders"))
    )
    day = col("day")
    history = daily_orders.filter(day < 0)
    history_days = -(history.agg(F.min(day)).first()[0] or 0)
    smoothed = materialize(_smooth_sale_spikes(history))

    weighted_orders = F.sum(col("orders") * _recency_weight())
    weekday_share = safe_divide(weighted_orders, smoothed.agg(weighted_orders).scalar())
    shares = smoothed.groupBy("weekday").agg(weekday_share.alias("share"))
    weekly_forecast = greatest(col("level") + col("slope") * floor(day / 7), lit(0.0))
    return (
        _fit_weekly_trends(
            history.select("customer_state").distinct(), smoothed, history_days
        )
        .withColumn("day", explode(sequence(lit(0), lit(days - 1))))
        .withColumn("weekday", day % 7)
        .join(shares, "weekday", "left")
        .join(daily_orders, ["customer_state", "day"], "left")
        .select(
            "customer_state",
            date_add(lit(start), day).alias("forecast_date"),
            zero_if_null("orders").alias("actual_orders"),
            (weekly_forecast * zero_if_null("share")).alias("forecast_orders"),
        )
    )


def _smooth_sale_spikes(history: DataFrame) -> DataFrame:
    """Add `week` and `weekday`, and scale sale spikes down to their weekday's rolling median."""
    total, baseline = col("total"), col("usual")
    window_bounds = (-BASELINE_WINDOW_DAYS, BASELINE_WINDOW_DAYS)
    weekday_window = (
        Window.partitionBy("weekday").orderBy("day").rangeBetween(*window_bounds)
    )
    daily_baselines = (
        history.groupBy("day")
        .agg(F.sum("orders").alias("total"))
        .withColumns({"week": floor(col("day") / 7), "weekday": pmod("day", 7)})
        .withColumn("usual", percentile(total, 0.5).over(weekday_window))
    )
    factor = when(total > baseline * SALE_SPIKE_FACTOR, baseline / total).otherwise(1)
    return history.join(daily_baselines, "day").select(
        "customer_state", "week", "weekday", (col("orders") * factor).alias("orders")
    )


def _recency_weight() -> Column:
    return F.pow(2.0, col("week") / HALF_LIFE_WEEKS)


def _fit_weekly_trends(
    states: DataFrame, history: DataFrame, history_days: int
) -> DataFrame:
    """Fit each state's `level` at week 0 and weekly `slope` by weighted least squares.

    Weeks without orders count as zero. A partial first week is scaled up to a full week and
    down-weighted proportionally.
    """
    weekly_totals = history.groupBy("customer_state", "week").agg(
        F.sum("orders").alias("orders")
    )
    week = col("week")
    coverage = least((history_days + 7 * (week + 1)) / 7, lit(1.0))
    orders = zero_if_null("orders") / coverage
    weight = _recency_weight() * coverage

    def mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    covariance = mean(week * orders) - mean(week) * mean(orders)
    slope = when(
        count("*") > 1, covariance / (mean(week**2) - mean(week) ** 2)
    ).otherwise(0)
    return (
        states.withColumn("week", explode(sequence(lit(-history_days // 7), lit(-1))))
        .join(weekly_totals, ["customer_state", "week"], "left")
        .groupBy("customer_state")
        .agg((mean(orders) - slope * mean(week)).alias("level"), slope.alias("slope"))
    )
