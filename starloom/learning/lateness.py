"""Predict the probability of late delivery from features available when an order is placed."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, log, struct, when

from starloom.functions.amounts import zero_if_null
from starloom.functions.dates import day_of_week, timestamp_ntz_literal
from starloom.plans.orders import CATEGORY, PURCHASED_AT
from starloom.storage.scratch import materialize

FEATURES = ["state", "payment_type", "category", "weekday", "shipping", "log_freight"]

# Feature hashing needs no vocabulary of states or categories, and handles null and unseen values.
_NUM_HASHED_FEATURES = 4096

# L2 penalty expressed as a prior sample size, so regularisation weakens as the training set grows.
_PRIOR_ORDERS = 50


def score_lateness(orders: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on orders placed before `cutoff` and predict late-delivery probability for the rest.

    Orders with identical features and label are aggregated into one weighted sample, so the cost
    of each training iteration does not grow with the order history.
    """
    order_features = materialize(_build_order_features(orders))
    is_before_cutoff = col("purchased_at") < timestamp_ntz_literal(cutoff)
    is_late = col("is_late_delivery")
    training_data = materialize(
        order_features.filter(is_before_cutoff & is_late.isNotNull())
        .groupBy(*FEATURES, is_late.cast("int").alias("label"))
        .count()
    )
    label_counts = dict(training_data.groupBy("label").sum("count").collect())
    total_count = sum(label_counts.values())
    late_count = label_counts.get(1, 0)

    scoring_data = order_features.filter(~is_before_cutoff)
    if 0 < late_count < total_count:
        hasher = FeatureHasher(inputCols=FEATURES, outputCol="features")
        hash_features = hasher.setNumFeatures(_NUM_HASHED_FEATURES).transform
        regression = LogisticRegression(
            weightCol="count", regParam=_PRIOR_ORDERS / total_count, tol=1e-4
        )
        scoring_data = regression.fit(hash_features(training_data)).transform(
            hash_features(scoring_data)
        )
        probability = vector_to_array("probability")[1]
    else:
        # With fewer than two classes, fall back to the Laplace-smoothed base rate.
        probability = lit((late_count + 1) / (total_count + 2))
    return scoring_data.select(
        "order_id", is_late, probability.alias("late_probability")
    )


def _build_order_features(orders: DataFrame) -> DataFrame:
    """Build one feature row per order, taking item features from its highest-freight item."""
    purchased_at = F.min(PURCHASED_AT)
    max_freight_item = F.max(struct("freight_value", CATEGORY))
    freight = max_freight_item["freight_value"].cast("double")
    shipping = (
        when(freight > 0, "charged").when(freight <= 0, "free").otherwise("unknown")
    )
    # Centre on $10 so that the zero imputed for free shipping falls among typical charges.
    log_freight = zero_if_null(when(freight > 0, F.round(log(freight / 10), 1)))
    return (
        orders.dropna(subset=["order_id", PURCHASED_AT])
        .groupBy("order_id")
        .agg(
            purchased_at.alias("purchased_at"),
            bool_or("is_late_delivery").alias("is_late_delivery"),
            F.min("customer_state").alias("state"),
            F.min("payment_type").alias("payment_type"),
            max_freight_item[CATEGORY].alias("category"),
            day_of_week(purchased_at).cast("string").alias("weekday"),
            shipping.alias("shipping"),
            log_freight.alias("log_freight"),
        )
    )
