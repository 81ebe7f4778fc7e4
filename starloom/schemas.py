"""Source table schemas. All timestamps are timezone-naive (TIMESTAMP_NTZ)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

AMOUNT = DecimalType(12, 2)
MEAN = DecimalType(18, 2)
TOTAL = DecimalType(38, 2)


@dataclass(frozen=True)
class Source:
    """An external source table and its required schema."""

    name: str
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


TRIP_RECORD = _build_schema(
    trip_id=LongType(),
    pickup_datetime=TimestampNTZType(),
    dropoff_datetime=TimestampNTZType(),
    passenger_count=IntegerType(),
    trip_distance=AMOUNT,
    fare_amount=AMOUNT,
    tip_amount=AMOUNT,
    total_amount=AMOUNT,
)

RAW_TRIPS = Source(
    "raw_trips",
    StructType(
        [
            *TRIP_RECORD,
            *_build_schema(
                trip_duration_min=IntegerType(), loaded_at=TimestampNTZType()
            ),
        ]
    ),
)

TRIP_EXTRACTS = Source(
    "trip_extracts", StructType([*RAW_TRIPS.schema, *_build_schema(run_no=LongType())])
)

BUILD_RUNS = Source(
    "build_runs", _build_schema(run_no=LongType(), started_at=TimestampNTZType())
)

TRIP_FILES = Source(
    "trip_files",
    _build_schema(
        file_id=LongType(),
        file_name=StringType(),
        run_date=DateType(),
        arrived_at=TimestampNTZType(),
        header_line=StringType(),
    ),
)

TRIP_LINES = Source(
    "trip_lines",
    _build_schema(file_id=LongType(), line_no=LongType(), line_text=StringType()),
)

TAXI_ZONES = Source(
    "taxi_zones",
    _build_schema(zone_id=LongType(), zone_name=StringType(), borough=StringType()),
)

RUN_LOG = Source(
    "run_log",
    _build_schema(
        id=LongType(),
        run_date=DateType(),
        status=StringType(),
        created_at=TimestampNTZType(),
    ),
)

RAW_ORDERS = Source(
    "raw_orders",
    _build_schema(
        order_id=StringType(),
        item_no=IntegerType(),
        customer_id=StringType(),
        customer_city=StringType(),
        customer_state=StringType(),
        product_id=StringType(),
        product_category_name_english=StringType(),
        order_status=StringType(),
        order_purchase_timestamp=TimestampNTZType(),
        payment_no=IntegerType(),
        payment_type=StringType(),
        payment_value=AMOUNT,
        price=AMOUNT,
        freight_value=AMOUNT,
        review_score=IntegerType(),
        review_comment=StringType(),
        is_late_delivery=BooleanType(),
    ),
)
