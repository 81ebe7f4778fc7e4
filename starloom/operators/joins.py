"""Null-safe joins and a skew-aware lookup join."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    desc,
    explode,
    expr,
    get,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from starloom.operators.projection import array_literal, quoted
from starloom.operators.sizes import (
    can_broadcast,
    get_shuffle_partitions,
    estimate_size_in_bytes,
)
from starloom.operators.sketches import find_frequent_values
from starloom.storage.scratch import materialize

# Keys with at least this fraction of the rows are salted. The estimate may include keys half as
# frequent, so there are at most 1,000. Milder skew is left to adaptive query execution (AQE).
HOT_KEY_SHARE = 0.002

# A hot key gets one salt value per this many rows, which bounds replication of its lookup rows.
ROWS_PER_SALT = 64
# Salts are hash-partitioned, so an even distribution needs several per partition.
_SALTS_PER_PARTITION = 4

# A block is 2^12 consecutive integer keys.
_KEY_BLOCK_BITS = 12


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys occur in `other`, using null-safe equality."""
    return null_safe_join(df, other.select(*keys), keys, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys do not occur in `other`, using null-safe equality."""
    return null_safe_join(df, other.select(*keys), keys, "left_anti")


def null_safe_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on same-named keys using null-safe equality, keeping the key columns of `df`."""
    aliases = {key: f"_other_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return df.join(other.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def skew_aware_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    row_count: str | None = None,
) -> DataFrame:
    """Left- or inner-join a large, possibly skewed DataFrame to a lookup with few rows per key.

    `lookup` should be stored or materialized so that its size is known. If small, it is broadcast
    and `df` is not shuffled. Otherwise hot keys, including null, are salted across partitions.
    Detecting them takes an extra scan of `df`, unless `row_count` names a column of `lookup` that
    holds the number of `df` rows per key. Null keys never match.
    """
    if can_broadcast(lookup):
        return df.join(broadcast(lookup), list(keys), how)
    key_hash = f"xxhash64({', '.join(f'string({quoted(key)})' for key in keys)})"
    if row_count is None:
        hashes = df.select(expr(key_hash).alias("key"))
        frequent_keys = find_frequent_values(
            hashes, ["key"], HOT_KEY_SHARE, HOT_KEY_SHARE / 2
        )
        hot_keys = frequent_keys.select("key_value", "approx_rows")
    else:
        candidates = lookup.filter(col(row_count) > ROWS_PER_SALT).select(
            expr(key_hash), row_count
        )
        hot_keys = candidates.orderBy(desc(row_count)).limit(round(1 / HOT_KEY_SHARE))
    max_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(df)
    n_salts = _salt_count(key_hash, dict(hot_keys.collect()), max_salts)
    # Hashing the contents spreads the rows of one input partition, and the partition ID separates
    # identical rows. Unlike a random salt, both are deterministic across task retries.
    hashable_columns = [
        quoted(name) for name, dtype in df.dtypes if "map<" not in dtype
    ]
    salt = pmod(xxhash64(spark_partition_id(), *hashable_columns), n_salts).cast("int")
    salted = df.withColumn("_salt", when(n_salts > 1, salt).otherwise(0))
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def with_group_aggregates(
    df: DataFrame, key: str, *aggregates: Column, having: Column | None = None
) -> DataFrame:
    """Add per-key aggregates to each row. The key must not be null.

    Only groups that satisfy `having` are kept. Unlike a window, this avoids sending a whole group
    to one task: rows get one of 64 salts, and a per-group bitmask records the salts to join on.
    """
    salt = pmod(xxhash64(*map(quoted, df.columns)), lit(64)).cast("int")
    salted = df.withColumn("_salt", salt)
    groups = salted.groupBy(key).agg(
        *aggregates, expr("bit_or(shiftleft(1L, _salt)) AS _salts")
    )
    replicated = (
        (groups if having is None else groups.filter(having))
        .withColumn("_salt", explode(sequence(lit(0), lit(63))))
        .filter(getbit("_salts", "_salt") == 1)
    )
    return salted.join(replicated, [key, "_salt"]).drop("_salt", "_salts")


def prefilter_by_keys(
    table: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    batch_rows: int | None = None,
) -> DataFrame:
    """Prefilter a large table to a superset of the rows matching a stored batch, before a join.

    If the batch's keys can be broadcast, unmatched rows are dropped during the scan and never
    reach the join's shuffle. A larger batch of sequential IDs still spans few blocks of
    consecutive IDs, in which case the block numbers are broadcast instead.

    A batch with a single integer key need not be stored if `batch_rows` gives its row count.
    """
    batch_keys = batch.select(*keys)
    size_proxy = (
        batch_keys if batch_rows is None else batch.sparkSession.range(batch_rows)
    )
    if estimate_size_in_bytes(table.select(*keys)) <= 2 * estimate_size_in_bytes(
        size_proxy
    ):
        return table
    if can_broadcast(size_proxy):
        return semi_join(table, broadcast(batch_keys.distinct()), keys)
    if isinstance(batch_keys.schema[0].dataType, IntegralType):
        block = shiftright(keys[0], _KEY_BLOCK_BITS).alias("_block")
        blocks = materialize(batch_keys.select(block).distinct())
        if can_broadcast(blocks):
            candidates = semi_join(
                table.select("*", block), broadcast(blocks), ["_block"]
            )
            return candidates.drop("_block")
    return table


def _salt_count(key_hash: str, row_counts: Mapping[int, int], max_salts: int) -> Column:
    salt_counts = {
        key: min(max_salts, count // ROWS_PER_SALT) for key, count in row_counts.items()
    }
    hot_keys = {key: count for key, count in salt_counts.items() if count > 1}
    if not hot_keys:
        return lit(1)
    # Written as SQL, since passing hundreds of literals to the JVM one by one takes seconds.
    is_hot = expr(f"{key_hash} IN ({', '.join(f'{key}L' for key in hot_keys)})")
    position = array_position(
        array_literal(list(hot_keys), "array<long>"), expr(key_hash)
    ).cast("int")
    return when(
        is_hot, get(array_literal(list(hot_keys.values()), "array<int>"), position - 1)
    ).otherwise(1)
