"""Strict parsing of raw input strings. Malformed input returns null and never raises.

Spark's casts alone are too lenient for amounts and timestamps: they accept bare dates, a `T`
separator, zone offsets and non-ASCII digits. Input is therefore validated by regex before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import DataType, DecimalType, IntegralType, TimestampNTZType

_TIMESTAMP = r"^(?!0000)\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?\z"
_INTEGER = r"^ *[+-]?\d+ *\z"
_MANTISSA = r"[+-]?(?:\d++\.?\d*|\.\d+)"
_PLAIN_NUMBER = rf"^ *{_MANTISSA} *\z"
_NUMBER_WITH_EXPONENT = rf"^ *{_MANTISSA}[eE][+-]?\d+ *\z"

# Matches a comma and the next field: an optional quoted section, then anything up to a comma.
_CSV_FIELD = r',((?:"(?:[^"]++|"")*+"?)?[^,]*+)'


def parse_timestamp(text: Column) -> Column:
    """Parse a valid `YYYY-M-D H:M:S` timestamp, with or without zero padding."""
    return when(text.rlike(_TIMESTAMP), text.try_cast(TimestampNTZType()))


def parse_integer(text: Column, data_type: IntegralType) -> Column:
    """Parse an integer that fits the type. Allows a sign and surrounding spaces; rejects `1.0`."""
    return when(text.rlike(_INTEGER), text.try_cast(data_type))


def parse_decimal(text: Column, data_type: DecimalType) -> Column:
    """Parse a finite number that fits the type after rounding half away from zero."""
    # Range-check scientific notation as a double first: rescaling 1e-99999999 as a decimal
    # would stall a task for minutes.
    magnitude = F.abs(text.try_cast("double"))
    is_negligible = magnitude < 10.0 ** -(data_type.scale + 1)
    is_in_range = magnitude < 10.0**data_type.precision
    validated_text = when(text.rlike(_PLAIN_NUMBER), text).when(
        text.rlike(_NUMBER_WITH_EXPONENT),
        when(is_negligible, "0").when(is_in_range, text),
    )
    return validated_text.try_cast(data_type)


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse text with the parser for `data_type`, falling back to `try_cast`."""
    if isinstance(data_type, TimestampNTZType):
        return parse_timestamp(text)
    if isinstance(data_type, IntegralType):
        return parse_integer(text, data_type)
    if isinstance(data_type, DecimalType):
        return parse_decimal(text, data_type)
    return text.try_cast(data_type)


def split_csv(line: Column) -> Column:
    """Split a CSV line into an array of unquoted fields.

    `from_csv` needs the field count up front, but it varies between files.
    """
    quoted_fields = regexp_extract_all(concat(lit(","), line), lit(_CSV_FIELD))
    unquoted = transform(quoted_fields, _unquote)
    return when(line.contains('"'), unquoted).otherwise(split(line, ","))


def _unquote(field: Column) -> Column:
    inner = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), inner).otherwise(field)
