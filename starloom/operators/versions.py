"""SCD Type 2 history: compute the versions that new snapshots of a keyed table open and close."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    call_function,
    col,
    count_distinct,
    explode,
    first,
    format_string,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    raise_error,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from starloom.functions.dates import epoch_micros
from starloom.functions.keys import version_key
from starloom.operators.joins import skew_aware_join


def find_changed_keys_by_timestamp(
    open_versions_df: DataFrame,
    snapshots_df: DataFrame,
    key: str,
    updated_at_col: str,
    run_col: str,
) -> DataFrame:
    """Return the new, updated and duplicate keys for `build_versions_by_timestamp` to process."""
    incoming_df = snapshots_df.select(
        key, run_col, updated_at_col, lit(False).alias("is_stored")
    )
    stored_df = open_versions_df.select(key, "valid_from", lit(True).alias("is_stored"))
    needs_processing = (
        ~bool_or("is_stored")
        | (F.max(updated_at_col) > F.max("valid_from"))
        | (F.count(run_col) > count_distinct(run_col))
    )
    combined_df = incoming_df.unionByName(
        stored_df, allowMissingColumns=True
    ).repartition(key)
    return (
        combined_df.groupBy(key)
        .agg(needs_processing.alias("matters"))
        .filter("matters")
        .select(key)
    )


def find_changed_keys_by_value(
    open_versions_df: DataFrame,
    snapshot_df: DataFrame,
    key: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Return the keys for `build_versions_by_value` to process, shuffling hashes, not values."""
    # Spark's hash functions skip nulls, so include each column's null flag in the hash.
    row_hash = xxhash64(
        *value_cols, *[col(name).isNull() for name in value_cols]
    ).alias("digest")
    stored_df, incoming_df = (
        df.select(key, row_hash, lit(sign).alias("sign"))
        for df, sign in ((open_versions_df, -1), (snapshot_df, 1))
    )
    needs_processing = (F.sum("sign") != 0) | (F.min("digest") != F.max("digest"))
    compared_df = (
        stored_df.union(incoming_df).groupBy(key).agg(needs_processing.alias("matters"))
    )
    return compared_df.filter("matters").select(key)


def build_versions_by_timestamp(
    history_df: DataFrame | None,
    snapshots_df: DataFrame,
    key: str,
    updated_at_col: str,
    run_col: str,
) -> DataFrame:
    """Return the versions opened or closed by one or more snapshots, keyed by `scd_id`.

    Snapshots are applied in `run_col` order. A new key opens a version, and a strictly later
    `updated_at_col` closes it and opens the next. Values are not compared. Versions of deleted
    keys stay open, as do versions with a null timestamp. Columns missing from either input are
    filled with nulls. A duplicate key within a snapshot fails the job.
    """
    candidates_df = snapshots_df.withColumns(
        {"valid_from": col(updated_at_col), "_stored": lit(False)}
    )
    if history_df is not None:
        open_versions_df = history_df.filter(col("valid_to").isNull()).withColumn(
            "_stored", lit(True)
        )
        candidates_df = candidates_df.unionByName(
            open_versions_df, allowMissingColumns=True
        )

    # A key's stored version has a null run and sorts first, followed by one row per run.
    run_window = Window.partitionBy(key).orderBy(run_col)
    preceding_window = run_window.rowsBetween(Window.unboundedPreceding, -1)
    is_newer = col("valid_from") > F.max("valid_from").over(preceding_window)
    opens_version = (
        when(row_number().over(run_window) == 1, True)
        .when(lag(run_col).over(run_window) == col(run_col), _duplicate_key_error(key))
        .otherwise(is_newer & first("valid_from").over(preceding_window).isNotNull())
    )
    return (
        candidates_df.withColumn("_opens", opens_version)
        .filter("_opens")
        .withColumns(
            {
                "scd_id": version_key(col(key), col("valid_from")),
                "updated_at": col("valid_from"),
                "valid_to": lead("valid_from").over(run_window),
            }
        )
        .filter(~col("_stored") | col("valid_to").isNotNull())
        .drop("_opens", "_stored", run_col)
        .transform(
            _move_columns_to_end, ["scd_id", "updated_at", "valid_from", "valid_to"]
        )
    )


def build_versions_by_value(
    history_df: DataFrame | None,
    snapshot_df: DataFrame,
    key: str,
    value_cols: Sequence[str],
    run_no: int,
) -> DataFrame:
    """Return the versions opened or closed by a snapshot, keyed by `key` and `from_run`.

    A null-safe comparison of `value_cols` captures deletes and updates with no timestamp change.
    """
    value_struct = struct(*value_cols)
    current_df = snapshot_df.groupBy(key).agg(
        when(F.count("*") > 1, _duplicate_key_error(key))
        .otherwise(first(value_struct))
        .alias("new")
    )
    if history_df is None:
        comparison_df = current_df.withColumns(
            {"old": when(lit(False), col("new")), "from_run": lit(None).cast("long")}
        )
    else:
        open_versions_df = history_df.filter(col("to_run").isNull())
        comparison_df = current_df.join(
            open_versions_df.select(key, value_struct.alias("old"), "from_run"),
            key,
            "full",
        )

    old = col("old")
    new = col("new")
    current_run = lit(run_no).cast("long")
    end_reason = when(new.isNull(), "deleted").otherwise("changed")
    closed_version = _version_struct(old, col("from_run"), current_run, end_reason)
    new_version = _version_struct(
        new, current_run, lit(None).cast("long"), lit(None).cast("string")
    )
    return (
        comparison_df.filter(~old.eqNullSafe(new))
        .select(key, inline(array(closed_version, new_version)))
        .filter(col("row").isNotNull())
        .select(key, "row.*", "from_run", "to_run", "end_reason")
    )


def point_in_time_join(
    versions_df: DataFrame, timestamps_df: DataFrame, timestamp_col: str
) -> DataFrame:
    """Join each row of `timestamps_df` to the versions with `valid_from` <= timestamp < `valid_to`.

    A null `valid_to` is open-ended. To make this an equi-join, the time range is split into as
    many bins as there are timestamps, and each version is matched only in the bins it overlaps.
    """
    ts_micros = epoch_micros(col(timestamp_col))
    min_micros, max_micros, count = timestamps_df.agg(
        F.min(ts_micros), F.max(ts_micros), F.count(ts_micros)
    ).first()
    min_micros, max_micros = min_micros or 0, max_micros or 0
    bin_width = (max_micros - min_micros) // max(count, 1) + 1

    def get_bin(micros: Column) -> Column:
        return call_function("div", micros - min_micros, lit(bin_width))

    start = greatest(epoch_micros(col("valid_from")), lit(min_micros))
    end = least(epoch_micros(col("valid_to")), lit(max_micros))
    binned_df = versions_df.filter(
        col("valid_from").isNotNull() & (start <= end)
    ).withColumn("_bin", explode(sequence(get_bin(start), get_bin(end))))
    has_started = col("valid_from") <= col(timestamp_col)
    has_not_ended = col("valid_to").isNull() | (col(timestamp_col) < col("valid_to"))
    candidates_df = skew_aware_join(
        binned_df,
        timestamps_df.withColumn("_bin", get_bin(ts_micros)),
        ["_bin"],
        "inner",
    )
    return candidates_df.filter(has_started & has_not_ended).drop("_bin")


def _version_struct(
    row: Column, from_run: Column, to_run: Column, end_reason: Column
) -> Column:
    return struct(
        row.alias("row"),
        from_run.alias("from_run"),
        to_run.alias("to_run"),
        end_reason.alias("end_reason"),
    )


def _duplicate_key_error(key: str) -> Column:
    return raise_error(
        format_string(f"{key} %s occurs more than once in one run", col(key))
    )


def _move_columns_to_end(rows: DataFrame, last: Sequence[str]) -> DataFrame:
    return rows.select(*[name for name in rows.columns if name not in last], *last)
