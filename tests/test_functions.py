"""Tests for column expressions against known values and Python's arithmetic and parsers."""

from __future__ import annotations

import csv
import hashlib
import io
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import IntegerType, StructType

from starloom.functions import amounts, dates, keys, parsing
from starloom.schemas import AMOUNT
from starloom.sources.tables import create_inline_table
from tests.support.rows import parse_timestamp

X, CENT = "x", Decimal("0.01")
AMOUNT_STRATEGY = st.decimals("-9999999999.99", "9999999999.99", places=2)


def evaluate(
    spark: SparkSession, expression: Column, data_type: str, values: list
) -> list:
    """Evaluate the expression for each input value, supplied as column `x`."""
    schema = StructType.fromDDL(f"{X} {data_type}")
    df = create_inline_table(spark, [{X: value} for value in values], schema)
    return [row[0] for row in df.select(expression).collect()]


def assert_expression_results(
    spark: SparkSession, expression: Column, data_type: str, cases: dict
) -> None:
    results = evaluate(spark, expression, data_type, list(cases))
    assert dict(zip(cases, results, strict=True)) == cases


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.tuples(AMOUNT_STRATEGY, AMOUNT_STRATEGY), min_size=30, max_size=60))
def test_tip_percentage_matches_decimal_half_up_rounding(spark, pairs):
    pairs = [
        *pairs,
        (230 * CENT, 1600 * CENT),
        (-230 * CENT, 1600 * CENT),
        (CENT, 0 * CENT),
    ]
    percentage = amounts.tip_percentage(col(X)[0], col(X)[1])
    assert evaluate(spark, percentage, "array<decimal(12,2)>", pairs) == [
        (100 * tip / fare).quantize(CENT, ROUND_HALF_UP) if fare else None
        for tip, fare in pairs
    ]


def test_rounded_mean_avoids_double_rounding(spark):
    amount = when(col("id") == 0, 100).otherwise(0).cast(AMOUNT)
    means = amounts.rounded_mean(amount), amounts.rounded_mean(-amount)
    below_half_df = spark.range(20001).agg(*means)
    exact_half_df = spark.range(20000).agg(*means)
    assert tuple(below_half_df.first()) == (0, 0)
    assert tuple(exact_half_df.first()) == (CENT, -CENT)


def test_duration_hours_truncates_unless_fractional(spark):
    truncated_cases = {59: 0.0, 90: 1.0, -90: -1.0, None: None}
    assert_expression_results(
        spark, dates.duration_hours(col(X)), "int", truncated_cases
    )
    assert_expression_results(
        spark, dates.duration_hours(col(X), fractional=True), "int", {90: 1.5}
    )


def test_duration_minutes_uses_wall_clock_time_across_dst_gap(spark):
    minutes = dates.duration_minutes(
        dates.timestamp_ntz_literal(parse_timestamp("2024-03-10 01:30")), col(X)
    )
    cases = {
        parse_timestamp("2024-03-10 02:30"): 60,
        parse_timestamp("2024-03-10 01:28:30"): -1,
        parse_timestamp("9999-01-01"): None,
    }
    assert_expression_results(spark, minutes, "timestamp_ntz", cases)


def test_calendar_attributes(spark):
    saturday = date(2024, 1, 6)
    sunday = date(2024, 1, 7)
    monday = date(2024, 1, 8)
    assert_expression_results(
        spark, dates.day_of_week(X), "date", {saturday: 6, sunday: 0, None: None}
    )
    assert_expression_results(
        spark, dates.is_weekend(X), "date", {sunday: True, monday: False, None: False}
    )


def test_null_date_has_surrogate_key_but_null_foreign_key(spark):
    non_null_cases = {date(2024, 1, 6): "83c888e0fe339f36c20e09db117ed16a"}
    null_key = "f14cc5cdce0420f4a5a6b6d9d7b85f39"
    assert_expression_results(
        spark, keys.surrogate_key(col(X)), "date", non_null_cases | {None: null_key}
    )
    assert_expression_results(
        spark, keys.date_key(X), "date", non_null_cases | {None: None}
    )


def test_version_key_hashes_timestamp_without_trailing_zeros(spark):
    hash_inputs = {
        parse_timestamp("2024-03-10 02:00:00"): "7|2024-03-10 02:00:00",
        parse_timestamp("2024-03-10 02:00:00.250000"): "7|2024-03-10 02:00:00.25",
        None: "7|",
    }
    digests = {
        ts: hashlib.md5(text.encode()).hexdigest() for ts, text in hash_inputs.items()
    }
    assert_expression_results(
        spark, keys.version_key(lit(7), col(X)), "timestamp_ntz", digests
    )


def test_timestamp_parsing_is_strict(spark):
    # Synthetic, deliberately malformed inputs.
    invalid = [
        "2024-01-05",
        "2024-01-05T03:04:05",
        "2024-01-05 03:04:05.0",
        "2024-01-05 03:04:05 ",
    ]
    invalid += ["2023-02-29 0:0:0", "2024-1-1 24:0:0", "2024-1-1 0:0:60"]
    invalid += ["0000-1-1 0:0:0", "24-1-1 0:0:0"]
    valid = {
        "2024-3-10 2:4:5": parse_timestamp("2024-03-10 02:04:05"),
        "2024-02-29 00:00:00": parse_timestamp("2024-02-29"),
    }
    assert_expression_results(
        spark, parsing.parse_timestamp(col(X)), "string", valid | dict.fromkeys(invalid)
    )


def test_integer_parsing_is_strict(spark):
    # Synthetic, deliberately malformed inputs.
    invalid = ["1.0", "1e2", "1_000", "+-1", "1 2", " ", "2147483648", "\u0661", "1\n"]
    valid = {" +007 ": 7, "-2147483648": -(2**31)}
    parsed = parsing.parse_integer(col(X), IntegerType())
    assert_expression_results(spark, parsed, "string", valid | dict.fromkeys(invalid))


def test_decimal_parsing_is_strict_and_handles_extreme_exponents(spark):
    # Synthetic, deliberately malformed inputs.
    invalid = [
        "nan",
        "inf",
        "$1",
        "1,5",
        "1d",
        ".",
        "e5",
        "9999999999.995",
        "1e10",
        "1e999999999",
    ]
    valid = {
        " .5 ": "0.5",
        "5.": "5",
        "-1.005": "-1.01",
        "3066e-2": "30.66",
        "5E-3": "0.01",
    }
    valid |= {"1e-99999999": "0", "0e999": "0", "9999999999.994": "9999999999.99"}
    valid |= {"0.004" + "9" * 60: "0"}
    cases = {text: Decimal(value) for text, value in valid.items()} | dict.fromkeys(
        invalid
    )
    assert_expression_results(
        spark, parsing.parse_decimal(col(X), AMOUNT), "string", cases
    )


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text(',"\\ aé#', max_size=6), min_size=1, max_size=6), min_size=30
    ),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_split_csv_round_trips_csv_writer_output(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    lines = buffer.getvalue().splitlines()
    assert evaluate(spark, parsing.split_csv(col(X)), "string", lines) == records


def test_split_csv_handles_unclosed_quotes_and_long_quoted_fields(spark):
    cases = {
        '1,"open,2': ["1", '"open,2'],
        '"' + 'a""' * 50_000 + '",2': ['a"' * 50_000, "2"],
    }
    assert_expression_results(spark, parsing.split_csv(col(X)), "string", cases)
