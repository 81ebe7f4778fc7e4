"""Map spelling variants of customer cities to canonical names."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, count_distinct, min_by, struct

from starloom.operators.joins import null_safe_join
from starloom.storage.scratch import materialize


def conform_cities(orders_df: DataFrame) -> DataFrame:
    """Return each city spelling per state with its order count, `city_key` and `canonical_city`.

    Spellings with the same state and key are treated as one city. The canonical name is the
    spelling with the most orders, with ties going to the one that sorts first. A spelling made
    up only of spaces and accents gets a null key and canonical name.
    """
    city_key_cols = ["customer_state", "city_key"]
    spellings_df = materialize(
        orders_df.filter(col("customer_city").isNotNull())
        .groupBy("customer_state", "customer_city")
        .agg(count_distinct("order_id").alias("order_count"))
        .withColumn("city_key", city_key(col("customer_city")))
    )
    most_frequent = min_by(
        "customer_city", struct(-col("order_count"), "customer_city")
    )
    valid_df = spellings_df.filter(col("city_key").isNotNull())
    canonical_df = valid_df.groupBy(*city_key_cols).agg(
        most_frequent.alias("canonical_city")
    )
    return null_safe_join(spellings_df, canonical_df, city_key_cols).select(
        "customer_state", "customer_city", "city_key", "canonical_city", "order_count"
    )


def city_key(city_name: Column) -> Column:
    """Lowercase a non-null city name and strip accents and extra spaces; an empty result is null.

    Spark has no Unicode decomposition, so this runs as a Python UDF, once per distinct spelling.
    """

    # Nested functions are pickled by value, so executors don't need this package installed.
    def normalize_name(name: str) -> str | None:
        decomposed = unicodedata.normalize("NFD", name)
        unaccented = "".join(
            char for char in decomposed if unicodedata.category(char) != "Mn"
        )
        return " ".join(filter(None, unaccented.lower().split(" "))) or None

    def normalize_batch(names: pa.Array) -> pa.Array:
        return pa.array(map(normalize_name, names.to_pylist()), pa.string())

    return arrow_udf(normalize_batch, "string")(city_name)
