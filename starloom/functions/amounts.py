"""Monetary arithmetic. Uses decimals so that results do not depend on row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, try_divide, when

from starloom.schemas import MEAN, TOTAL


def tip_percentage(tip: Column, fare: Column) -> Column:
    """Return the tip as a percentage of the fare, to two decimal places; null for a zero fare.

    A 2.30 tip on a 16.00 fare is exactly 14.375% and rounds to 14.38; doubles would give 14.37.
    """
    return F.round(try_divide(tip * 100, fare), 2).cast(MEAN)


def order_value(price: Column, freight: Column) -> Column:
    """Return the item price plus freight, or null if either is null."""
    return price + freight


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning null if there are none."""
    return F.sum(amount).cast(TOTAL)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning zero if there are none."""
    return zero_if_null(F.sum(amount)).cast(TOTAL)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with zero."""
    return coalesce(value, lit(0))


def rounded_mean(amount: Column | str) -> Column:
    """Compute the exact group mean of scale-2 decimals, rounded half away from zero to scale 2.

    Rounding the result of `avg` would round twice, because `avg` keeps only six decimal places.
    """
    amount_sum, count = F.sum(amount), F.count(amount)
    rounding_offset = when(amount_sum < 0, -count).otherwise(count)
    hundredths = call_function("div", amount_sum * 200 + rounding_offset, count * 2)
    return when(count > 0, (hundredths.cast("decimal(20,0)") / 100).cast(MEAN))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient as a double, or null if `denominator` is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to the range [`low`, `high`], preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)
