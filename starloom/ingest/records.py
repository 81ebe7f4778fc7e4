"""Parse, validate and deduplicate delivered CSV trip records, and compute load metrics.

`files` has one row per delivery. `records` has one row per non-empty line, with string fields.
`parsed` is the output of `parse_records`, and `deliveries` is the output of `validate_deliveries`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_join,
    coalesce,
    col,
    count,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from starloom.functions.amounts import zero_if_null
from starloom.functions.comparisons import differing_fields
from starloom.functions.dates import duration_minutes
from starloom.functions.parsing import parse_as, split_csv
from starloom.ingest.run_log import LOADED, SKIPPED
from starloom.operators.checks import SizeRule
from starloom.operators.increments import rows_to_insert
from starloom.operators.joins import skew_aware_join, prefilter_by_keys
from starloom.operators.projection import select_without_pushdown
from starloom.schemas import TRIP_RECORD
from starloom.storage.scratch import materialize

TRIP_FIELDS = TRIP_RECORD.fieldNames()

# If several fields of a record fail to parse, only the first in this order is reported.
FIELD_CHECK_ORDER = [
    "pickup_datetime",
    "dropoff_datetime",
    "trip_id",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "total_amount",
]

DELIVERY_SIZE_RULE = SizeRule(100, "skip")
SIZE_RULES = (
    DELIVERY_SIZE_RULE,
    SizeRule(1000, "skip"),
    SizeRule(1000, "raise"),
    SizeRule(1, "raise"),
)


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each field to its schema type. Ranges are not checked, so zeros and negatives pass.

    Records that fail to parse retain their `line_text` and get a `bad_field` and a `reason`.
    """
    typed = records.select(
        "file_id",
        "line_no",
        "line_text",
        *[
            parse_as(col(field.name), field.dataType).alias(field.name)
            for field in TRIP_RECORD
        ],
        *[col(name).isNull().alias(f"{name}_is_missing") for name in TRIP_FIELDS],
    )
    parse_failed = {name: col(name).isNull() for name in FIELD_CHECK_ORDER}
    bad_field = coalesce(*[when(parse_failed[name], name) for name in parse_failed])
    is_missing = coalesce(
        *[when(parse_failed[name], col(f"{name}_is_missing")) for name in parse_failed]
    )
    minutes = duration_minutes(col("pickup_datetime"), col("dropoff_datetime"))
    return select_without_pushdown(typed, "*").select(
        "file_id",
        "line_no",
        *TRIP_FIELDS,
        minutes.alias("trip_duration_min"),
        when(bad_field.isNotNull(), col("line_text")).alias("line_text"),
        bad_field.alias("bad_field"),
        when(is_missing, "missing").when(~is_missing, "invalid").alias("reason"),
    )


def get_accepted_records(parsed: DataFrame) -> DataFrame:
    """Return successfully parsed records as typed trips with their source file and line number."""
    return parsed.filter(col("bad_field").isNull()).drop(
        "line_text", "bad_field", "reason"
    )


def get_rejected_records(parsed: DataFrame) -> DataFrame:
    """Return records that failed to parse, with their raw text and rejection reason."""
    return parsed.filter(col("bad_field").isNotNull()).select(
        "file_id", "line_no", "line_text", "bad_field", "reason"
    )


def detect_header_drift(files: DataFrame, records: DataFrame) -> DataFrame:
    """Return deliveries whose header differs from the expected schema, with their record counts.

    Extra and reordered columns load silently; a missing column causes every record to be rejected.
    """
    expected = lit(TRIP_FIELDS)
    header = col("header")
    actual_order = array_intersect(header, expected)
    return (
        files.select("file_id", split_csv(col("header_line")).alias("header"))
        .filter(header != expected)
        .join(records.groupBy("file_id").count(), "file_id", "left")
        .select(
            "file_id",
            array_join(array_except(expected, header), ",").alias("missing_fields"),
            array_join(array_except(header, expected), ",").alias("extra_fields"),
            (actual_order != array_intersect(expected, header)).alias("is_reordered"),
            zero_if_null("count").alias("records"),
        )
    )


def evaluate_size_rules(
    files: DataFrame, records: DataFrame, rules: Sequence[SizeRule]
) -> DataFrame:
    """Return the outcome per delivery and size rule: `pass` or the rule's `on_fail` action."""
    counts = records.groupBy("file_id").agg(count("*").alias("records"))
    row_count = zero_if_null("records")
    outcomes = [
        struct(
            lit(rule.min_rows).alias("min_rows"),
            lit(rule.on_fail).alias("on_fail"),
            row_count.alias("row_count"),
            when(rule.admits(row_count), "pass")
            .otherwise(rule.on_fail)
            .alias("outcome"),
        )
        for rule in rules
    ]
    return files.join(counts, "file_id", "left").select(
        "file_id", inline(array(*outcomes))
    )


def validate_deliveries(
    files: DataFrame, parsed: DataFrame, rule: SizeRule
) -> DataFrame:
    """Return record counts and `status` per delivery. Bad records count toward the size rule."""
    counts = parsed.groupBy("file_id").agg(
        count("*").alias("records"), count("bad_field").alias("bad_records")
    )
    passes_rule = rule.admits(zero_if_null("records"))
    accepted_count = when(passes_rule, col("records") - col("bad_records"))
    return files.join(counts, "file_id", "left").select(
        "file_id",
        "file_name",
        "run_date",
        "arrived_at",
        when(passes_rule, LOADED).otherwise(SKIPPED).alias("status"),
        zero_if_null("records").alias("rows_read"),
        zero_if_null(accepted_count).alias("rows_accepted"),
        zero_if_null(when(passes_rule, col("bad_records"))).alias("rows_rejected"),
    )


def get_new_trips(
    deliveries: DataFrame,
    parsed: DataFrame,
    stored_trips: DataFrame,
    n_records: int | None = None,
) -> DataFrame:
    """Return the earliest accepted record for each trip that is not already stored.

    Unless `parsed` is a stored relation, pass its row count as `n_records` for join planning.
    """
    existing = prefilter_by_keys(stored_trips, parsed, ["trip_id"], n_records)
    return rows_to_insert(
        _get_load_candidates(deliveries, parsed),
        existing,
        ["trip_id"],
        _arrival_order(),
    )


def compute_load_counters(deliveries: DataFrame, inserted: DataFrame) -> DataFrame:
    """Add per-delivery counts of accepted records that were inserted or dropped as duplicates."""
    counts = inserted.groupBy("file_id").agg(count("*").alias("inserted"))
    return deliveries.join(counts, "file_id", "left").select(
        *deliveries.columns,
        zero_if_null("inserted").alias("rows_inserted"),
        (col("rows_accepted") - zero_if_null("inserted")).alias("rows_duplicate"),
    )


def find_conflicting_resends(
    deliveries: DataFrame, parsed: DataFrame, stored_trips: DataFrame
) -> DataFrame:
    """Return dropped duplicates that differ from the retained record and may be lost corrections.

    Only trips that are already stored or delivered more than once are compared. The retained
    record matches itself, so it does not need to be excluded explicitly.
    """
    compare_columns = [name for name in TRIP_FIELDS if name != "trip_id"]
    values = struct(*compare_columns)
    candidates = _get_load_candidates(deliveries, parsed)
    existing = prefilter_by_keys(stored_trips, parsed, ["trip_id"]).select(
        "trip_id", values.alias("stored")
    )
    is_stored = col("stored").isNotNull()
    retained = (
        candidates.groupBy("trip_id")
        .agg(
            min_by(values, _arrival_order()).alias("first"), count("*").alias("offers")
        )
        .join(existing, "trip_id", "left")
        .filter(is_stored | (col("offers") > 1))
        .select(
            "trip_id",
            when(is_stored, "stored").otherwise("file").alias("winner"),
            coalesce("stored", "first").alias("kept"),
        )
    )
    changed_fields = differing_fields(col("kept"), values, compare_columns).alias(
        "changed_fields"
    )
    return (
        skew_aware_join(candidates, materialize(retained), ["trip_id"], "inner")
        .select("file_id", "line_no", "trip_id", "winner", changed_fields)
        .filter(col("changed_fields") != "")
    )


def _get_load_candidates(deliveries: DataFrame, parsed: DataFrame) -> DataFrame:
    """Return accepted records from deliveries that passed validation, with their arrival time."""
    valid_deliveries = deliveries.filter(col("status") == LOADED).select(
        "file_id", "file_name", "arrived_at"
    )
    return skew_aware_join(
        get_accepted_records(parsed), valid_deliveries, ["file_id"], "inner"
    )


def _arrival_order() -> Column:
    return struct("arrived_at", "file_id", "line_no")
