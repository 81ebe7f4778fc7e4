"""Sales and delivery metrics by category, location and time.

These reports read the delivered order rows because the order fact table fans out on its customer
and product dimension joins, which would inflate every sum.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    bit_get,
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    explode,
    lag,
    lit,
    month,
    struct,
    to_date,
    when,
    year,
)

from starloom.functions.amounts import zero_if_null, safe_divide, total
from starloom.functions.dates import is_weekend, month_start
from starloom.plans.orders import CATEGORY, PURCHASED_AT
from starloom.storage.scratch import materialize

_GROUPING_ID_BITS = {"customer_state": 4, CATEGORY: 2, "year": 1}
_GRAND_TOTAL_GROUPING_ID = sum(_GROUPING_ID_BITS.values())


def order_count() -> Column:
    """Return an aggregate expression that counts distinct orders."""
    return count_distinct("order_id").alias("order_count")


def revenue() -> Column:
    """Return an aggregate expression that sums price plus freight where both are non-null."""
    return total("total_order_value").alias("revenue")


def compute_revenue_by_category(orders: DataFrame) -> DataFrame:
    """Compute order count and revenue per category. An order that spans categories counts in each."""
    return orders.groupBy(CATEGORY).agg(order_count(), revenue())


def compute_performance_by_location(orders: DataFrame) -> DataFrame:
    """Compute order count, revenue and mean review score per state and city."""
    return orders.groupBy("customer_state", "customer_city").agg(
        order_count(), revenue(), avg("review_score").alias("avg_review_score")
    )


def compute_daily_trend(orders: DataFrame) -> DataFrame:
    """Compute order count and revenue per purchase date."""
    return (
        orders.groupBy(to_date(PURCHASED_AT).alias("full_date"))
        .agg(order_count(), revenue())
        .select(
            "full_date",
            is_weekend("full_date").alias("is_weekend"),
            "order_count",
            "revenue",
        )
    )


def compute_monthly_trend(orders: DataFrame) -> DataFrame:
    """Compute monthly order count and revenue, with month-over-month growth if the prior month had sales."""
    monthly_totals = materialize(
        orders.groupBy(month_start(PURCHASED_AT).alias("first_day")).agg(
            order_count(), revenue()
        )
    )
    previous_month = monthly_totals.select(
        add_months("first_day", 1).alias("first_day"), col("revenue").alias("previous")
    )
    return monthly_totals.join(previous_month, "first_day", "left").select(
        year("first_day").alias("year"),
        month("first_day").alias("month"),
        "order_count",
        "revenue",
        safe_divide(col("revenue") - col("previous"), col("previous")).alias(
            "revenue_growth"
        ),
    )


def compute_late_delivery_rate(orders: DataFrame) -> DataFrame:
    """Compute the late delivery rate overall and by state, category and month, ignoring unknown outcomes."""
    breakdowns = ["state", "category", "month"]
    count_exprs = [
        zero_if_null(F.sum(name)).alias(name) for name in ("known_rows", "late_rows")
    ]
    base_counts = materialize(
        orders.groupBy(
            col("customer_state").alias("state"),
            col(CATEGORY).alias("category"),
            month_start(PURCHASED_AT).alias("month"),
        )
        .agg(
            count("is_late_delivery").alias("known_rows"),
            count_if("is_late_delivery").alias("late_rows"),
        )
        .withColumn("month", date_format("month", "yyyy-MM"))
    )
    breakdown_counts = (
        base_counts.unpivot(
            ["known_rows", "late_rows"], breakdowns, "breakdown", "group_value"
        )
        .groupBy("breakdown", "group_value")
        .agg(*count_exprs)
    )
    overall_counts = base_counts.agg(lit("all").alias("breakdown"), *count_exprs)
    return breakdown_counts.unionByName(
        overall_counts, allowMissingColumns=True
    ).withColumn("late_rate", safe_divide(col("late_rows"), col("known_rows")))


def summarize_reviews_by_lateness(orders: DataFrame) -> DataFrame:
    """Compute review count and mean score for late and on-time orders, per category."""
    review_columns = ["order_id", "review_score", "is_late_delivery"]
    is_late = col("is_late_delivery")
    score = col("review_score")
    return (
        orders.dropna(subset=review_columns)
        .select(CATEGORY, *review_columns)
        .distinct()
        .groupBy(CATEGORY)
        .agg(
            count_if(is_late).alias("late_reviews"),
            count_if(~is_late).alias("on_time_reviews"),
            avg(when(is_late, score)).alias("late_score"),
            avg(when(~is_late, score)).alias("on_time_score"),
        )
    )


def compute_revenue_cube(orders: DataFrame) -> DataFrame:
    """Compute a cube of exact order count, customer count and revenue by state, category and year.

    `rolled_up` is the grouping ID, a bitmask of rolled-up dimensions: state 4, category 2, year 1.

    A plain cube with two distinct counts shuffles each row sixteen times. Here each order or
    customer is counted in only one of its cells per group. This makes the counts additive like
    revenue, so only pre-aggregated cells are expanded across the eight grouping sets.
    """
    orders_with_year = orders.withColumn("year", year(PURCHASED_AT))
    distinct_metrics = {"order_count": "order_id", "customer_count": "customer_id"}
    cells = orders_with_year.groupBy(*_GROUPING_ID_BITS).agg(revenue())
    for metric, id_column in distinct_metrics.items():
        grouped_cells = _build_distinct_count_cells(
            orders_with_year, id_column
        ).groupBy(*_GROUPING_ID_BITS, "counts_in")
        cells = cells.unionByName(
            grouped_cells.agg(count("*").alias(metric)), allowMissingColumns=True
        )
    grouping_columns = [
        when(col("rolled_up").bitwiseAND(bit) == 0, col(dim)).alias(dim)
        for dim, bit in _GROUPING_ID_BITS.items()
    ]
    is_counted = bit_get("counts_in", "rolled_up") == 1
    count_exprs = [
        zero_if_null(F.sum(when(is_counted, col(metric)))).alias(metric)
        for metric in distinct_metrics
    ]
    return (
        cells.withColumn(
            "rolled_up", explode(lit(list(range(_GRAND_TOTAL_GROUPING_ID + 1))))
        )
        .groupBy("rolled_up", *grouping_columns)
        .agg(*count_exprs, total("revenue").alias("revenue"))
    )


def _build_distinct_count_cells(orders: DataFrame, id_column: str) -> DataFrame:
    """Return each ID's distinct cube cells with a bitmask of the grouping sets they count toward.

    Bit `rolled_up` of `counts_in` is set on the ID's first cell in each group of that grouping set.
    When sorted by two dimensions, a cell starts a new group for the leading dimension, or for the
    pair, if those values differ from the previous cell's. Three sort orders cover all grouping
    sets of one or two dimensions.
    """

    def build_mask(condition: Column, *grouping_set: str) -> Column:
        return condition.cast("int") * (
            1
            << (
                _GRAND_TOTAL_GROUPING_ID
                - sum(_GROUPING_ID_BITS[dim] for dim in grouping_set)
            )
        )

    def has_changed(dim: str) -> Column:
        return ~col("before")[dim].eqNullSafe(col(dim))

    dimensions = list(_GROUPING_ID_BITS)
    is_first = col("before").isNull()
    cells = (
        orders.filter(col(id_column).isNotNull())
        .select(id_column, *dimensions)
        .distinct()
    )
    bitmask = build_mask(lit(True), *dimensions) + build_mask(is_first)
    for major, minor in pairwise([*dimensions, dimensions[0]]):
        window = Window.partitionBy(id_column).orderBy(major, minor)
        previous_cell = lag(struct(major, minor)).over(window)
        is_group_start = is_first | has_changed(major)
        bitmask += build_mask(is_group_start, major) + build_mask(
            is_group_start | has_changed(minor), major, minor
        )
        cells = cells.withColumn("before", previous_cell).select(
            id_column, *dimensions, bitmask.alias("counts_in")
        )
        bitmask = col("counts_in")
    return cells


def compute_payment_mix(orders: DataFrame) -> DataFrame:
    """Compute deduplicated payment count, order count and amount paid per month and payment type.

    Each order is assigned to the month of its earliest row. Orders are first aggregated to one row
    per payment type, so each order's window partition stays small regardless of its input size.
    """
    first_purchased_at = F.min(PURCHASED_AT).alias(PURCHASED_AT)
    purchase_month = month_start(
        F.min(PURCHASED_AT).over(Window.partitionBy("order_id"))
    )
    month_total = F.sum("paid_value").over(Window.partitionBy("purchase_month"))
    return (
        orders.filter(col("order_id").isNotNull())
        .groupBy("order_id", "payment_type", "payment_no", "payment_value")
        .agg(first_purchased_at)
        .groupBy("order_id", "payment_type")
        .agg(
            first_purchased_at,
            count("*").alias("payments"),
            total("payment_value").alias("paid"),
        )
        .withColumn("purchase_month", purchase_month)
        .groupBy("purchase_month", "payment_type")
        .agg(
            F.sum("payments").alias("payment_count"),
            count("*").alias("order_count"),
            total("paid").alias("paid_value"),
        )
        .withColumn("paid_share", safe_divide(col("paid_value"), month_total))
    )
