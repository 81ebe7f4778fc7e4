"""Exact column-level profiling for any relation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, posexplode, struct, when
from pyspark.sql.types import DecimalType, IntegralType

from starloom.functions.amounts import zero_if_null
from starloom.schemas import TOTAL


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row, null and distinct counts, top value count and numeric range.

    All columns share one scan and one shuffle of value counts. Each value is unpivoted into a
    struct field of its own type, so nothing is converted to a string.
    """
    types = dict.fromkeys(column.dataType for column in df.schema)
    fields = {data_type: f"slot_{index}" for index, data_type in enumerate(types)}
    cells = [
        struct(
            *[
                (df[position] if column.dataType == data_type else lit(None))
                .cast(data_type)
                .alias(field)
                for data_type, field in fields.items()
            ]
        )
        for position, column in enumerate(df.schema)
    ]
    frequencies = (
        df.select(posexplode(array(*cells)).alias("position", "cell"))
        .groupBy("position", *[f"cell.{field}" for field in fields.values()])
        .count()
    )

    count = col("count")
    non_null_count = coalesce(
        *[when(col(field).isNotNull(), count) for field in fields.values()]
    )
    numeric_fields = [
        fields[dtype]
        for dtype in fields
        if isinstance(dtype, IntegralType | DecimalType)
    ]
    typed_null = lit(None).cast(TOTAL)
    stats = frequencies.groupBy("position").agg(
        F.sum(count).alias("row_count"),
        F.sum(when(non_null_count.isNull(), count)).alias("null_count"),
        F.count(non_null_count).alias("distinct_count"),
        F.max(non_null_count).alias("top_count"),
        coalesce(
            *[F.min(field).cast(TOTAL) for field in numeric_fields], typed_null
        ).alias("min_value"),
        coalesce(
            *[F.max(field).cast(TOTAL) for field in numeric_fields], typed_null
        ).alias("max_value"),
    )

    # Left-join from the column names so that an empty relation still gets one row per column.
    column_names = df.sparkSession.range(0, 1, 1, 1).select(
        posexplode(lit(df.columns)).alias("position", "column_name")
    )
    counts = ["row_count", "null_count", "distinct_count", "top_count"]
    return column_names.join(stats, "position", "left").select(
        "column_name",
        *[zero_if_null(name).alias(name) for name in counts],
        "min_value",
        "max_value",
    )
