"""Test data builders. Each builder returns a valid default row with optional field overrides."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, DateType, DecimalType, TimestampNTZType

from starloom.ingest.records import TRIP_FIELDS
from starloom.schemas import Source

HEADER = ",".join(TRIP_FIELDS)

parse_timestamp = datetime.fromisoformat


def trip(trip_id: object, **changes: object) -> dict:
    return {
        "trip_id": trip_id,
        "pickup_datetime": "2024-01-06 10:00:00",
        "dropoff_datetime": "2024-01-06 10:30:00",
        "passenger_count": 1,
        "trip_distance": 5,
        "fare_amount": 20,
        "tip_amount": 2,
        "total_amount": 22,
        "trip_duration_min": 30,
        "loaded_at": "2024-01-07 02:00:00",
    } | changes


def order(order_id: str | None, **changes: object) -> dict:
    return {
        "order_id": order_id,
        "item_no": 1,
        "customer_id": "c1",
        "customer_city": "north",
        "customer_state": "AA",
        "product_id": "p1",
        "product_category_name_english": "games",
        "order_status": "delivered",
        "order_purchase_timestamp": "2023-05-06 12:00:00",
        "payment_no": 1,
        "payment_type": "voucher",
        "payment_value": 12,
        "price": 10,
        "freight_value": 2,
        "review_score": 5,
        "is_late_delivery": False,
    } | changes


def record(trip_id: object, **changes: object) -> str:
    """Return a trip as a CSV line with fields in `HEADER` order."""
    row = trip(trip_id, **changes)
    return ",".join(str(row[name]) for name in TRIP_FIELDS)


def write_csv(path: Path, lines: Iterable[str], header: str = HEADER) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in [header, *lines]), encoding="utf-8")


def make_source_df(
    spark: SparkSession, source: Source, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(source, rows), source.schema)


def write_source(base_dir: Path, source: Source, rows: Iterable[Mapping]) -> str:
    """Append rows to the source table as a new Parquet file and return the base directory."""
    table_dir = base_dir / f"{source.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
    pq.write_table(_to_arrow_table(source, rows), part_path)
    return str(base_dir)


def _to_arrow_table(source: Source, rows: Iterable[Mapping]) -> pa.Table:
    typed_rows = [
        {
            field.name: _cast_value(row.get(field.name), field.dataType)
            for field in source.schema
        }
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(source.schema))


def _cast_value(value: object, data_type: DataType) -> object:
    if value is None:
        return None
    if isinstance(data_type, DecimalType):
        return Decimal(str(value))
    if isinstance(data_type, TimestampNTZType):
        return parse_timestamp(str(value))
    if isinstance(data_type, DateType):
        return date.fromisoformat(str(value))
    return value
