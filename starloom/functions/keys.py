"""Hash keys, which any task can compute without a sequence or a lookup."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, md5, to_date, when

# Placeholder hashed in place of a null key part. Already published keys depend on this value.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*parts: Column) -> Column:
    """Return the MD5 hex digest of the hyphen-joined parts, using a placeholder for nulls."""
    return _hash_key_parts(parts, separator="-", null_text=NULL_KEY_PART)


def date_key(timestamp: Column | str) -> Column:
    """Return the foreign key into a date dimension, or null if the timestamp is null."""
    date_col = to_date(timestamp)
    return when(date_col.isNotNull(), surrogate_key(date_col))


def version_key(key: Column, updated_at: Column) -> Column:
    """Return the MD5 hex digest that identifies a row version in a history table."""
    return _hash_key_parts((key, updated_at), separator="|", null_text="")


def _hash_key_parts(
    parts: tuple[Column, ...], separator: str, null_text: str
) -> Column:
    string_parts = [coalesce(part.cast("string"), lit(null_text)) for part in parts]
    return md5(concat_ws(separator, *string_parts))
