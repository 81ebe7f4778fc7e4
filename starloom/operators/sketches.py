"""Find frequent values using fixed-size sketches, without shuffling the values themselves."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    spark_partition_id,
)

# Merge sketches in two stages so that no task receives a sketch from every input partition.
_MERGE_GROUPS = 256

# A frequent-items sketch with m counters has a maximum error of 3.5 * n / m on n rows.
_SKETCH_ERROR_FACTOR = 3.5


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float, tolerance: float
) -> DataFrame:
    """Return values exceeding `min_share` of a column's non-null rows, with `approx_rows` counts.

    Values with a share below `min_share - tolerance` are never reported, and the count error is
    at most `tolerance / 2` times the number of rows. All columns must have the same data type.
    """
    num_counters = lit(math.ceil(2 * _SKETCH_ERROR_FACTOR / tolerance))
    max_items = lit(math.ceil(1 / (min_share - tolerance)))
    sketches_df = (
        df.unpivot([], list(columns), "column_name", "value")
        .filter(col("value").isNotNull())
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("column_name", "merge_group")
        .agg(
            call_function("approx_top_k_accumulate", col("value"), num_counters).alias(
                "sketch"
            ),
            count("*").alias("row_count"),
        )
        .groupBy("column_name")
        .agg(
            call_function("approx_top_k_combine", col("sketch"), num_counters).alias(
                "sketch"
            ),
            F.sum("row_count").alias("row_count"),
        )
    )
    top_items = call_function("approx_top_k_estimate", col("sketch"), max_items)
    return (
        sketches_df.select("column_name", "row_count", inline(top_items))
        .filter(col("count") > col("row_count") * (min_share - tolerance / 2))
        .drop("row_count")
        .withColumnsRenamed({"item": "key_value", "count": "approx_rows"})
    )
