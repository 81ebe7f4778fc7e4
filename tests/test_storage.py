"""Tests for atomic table writes and the allocation and cleanup of shared scratch space."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit

from starloom.operators.ranges import even_cuts
from starloom.storage import files
from starloom.storage.keyed import KeyedTable
from starloom.storage.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    materialize_with_cleanup,
    create_scratch_folder,
    scratch_scope,
)
from starloom.storage.table import Batch, Table
from starloom.storage.warehouse import export
from tests.support.comparing import collect_sorted_rows
from tests.support.stopping import stopped_before_changing


@pytest.fixture
def table(warehouse) -> Table:
    return warehouse.table("things")


@pytest.fixture
def pairs(spark):
    def make_df(*rows):
        return spark.createDataFrame(list(rows), "key int, value string").coalesce(1)

    return make_df


def by_tens(table: Table) -> KeyedTable:
    return KeyedTable(table, ["key"], floor(col("key") / 10))


def get_input_files(table: Table) -> set[str]:
    return set(table.read().inputFiles())


def test_table_does_not_exist_before_first_write(table, pairs):
    assert not table.exists()
    assert table.read_or_empty(pairs().schema).dtypes == pairs().dtypes
    with pytest.raises(FileNotFoundError):
        table.read()


def test_replacing_table_from_itself_does_not_affect_existing_readers(table, pairs):
    table.replace(pairs((1, "a")))
    original_df = table.read()
    table.replace(original_df.select(col("key") + 1))
    assert collect_sorted_rows(original_df) == [(1, "a")]
    assert collect_sorted_rows(table.read()) == [(2,)]


@pytest.mark.parametrize("change", [Table.replace, Table.append, KeyedTable.upsert])
def test_interrupted_write_leaves_table_unchanged(table, pairs, change):
    target = by_tens(table) if change is KeyedTable.upsert else table
    target.replace(pairs((1, "a")))
    with stopped_before_changing("things"):
        change(target, pairs((1, "b")))
    assert collect_sorted_rows(table.read()) == [(1, "a")]
    assert table.stale_paths()


def test_read_resolves_latest_version(spark, table):
    for i in range(9):
        table.append(spark.range(i, i + 1, 1, 1))
        assert len(table.read().inputFiles()) == i + 1


def test_batch_writes_are_idempotent_per_writer(table, pairs):
    for writer, batch_id in [("x", 0), ("x", 0), ("x", 1), ("x", 0), ("y", 0)]:
        table.append(pairs((batch_id, writer)), Batch(writer, batch_id))
    table.compact()
    by_tens(table).upsert(pairs((0, "replayed")), batch=Batch("x", 1))
    assert collect_sorted_rows(table.read()) == [(0, "x"), (0, "y"), (1, "x")]


@pytest.mark.parametrize("keyed", [by_tens, lambda table: KeyedTable(table, ["key"])])
def test_upsert_updates_inserts_and_deletes_by_key(table, pairs, keyed):
    table.replace(
        pairs((1, "old"), (1, "older"), (2, "kept"), (33, "deleted"), (None, "old"))
    )
    keyed(table).upsert(
        pairs((1, "new"), (4, "a"), (4, "b"), (None, "new")), pairs((33, None))
    )
    assert collect_sorted_rows(table.read()) == [
        (1, "new"),
        (2, "kept"),
        (4, "a"),
        (4, "b"),
        (None, "new"),
    ]


def test_upsert_reads_and_rewrites_only_affected_partitions(table, pairs):
    by_tens(table).replace(pairs((1, "a"), (2, "b"), (13, "c"), (14, "d")))
    (affected_file,) = by_tens(table).near(pairs((13, None))).inputFiles()
    unaffected_files = get_input_files(table) - {affected_file}
    by_tens(table).upsert(pairs((13, "new")))
    by_tens(table).upsert(pairs((25, "e")))
    by_tens(table).upsert(pairs())
    assert unaffected_files < get_input_files(table)
    assert [Path(path).parts[-2:] for path in table.stale_paths()] == [
        Path(affected_file).parts[-3:-1]
    ]
    assert collect_sorted_rows(table.read()) == [
        (1, "a"),
        (2, "b"),
        (13, "new"),
        (14, "d"),
        (25, "e"),
    ]


@pytest.mark.parametrize("key", ["id", "xxhash64(id)"])
def test_key_ranges_split_as_table_grows_regardless_of_key_distribution(
    spark, table, key
):
    def make_df(start, end, value):
        return spark.range(start, end).select(
            expr(key).alias("key"), lit(value).alias("value")
        )

    keyed_table = KeyedTable(table, ["key"])
    keyed_table.upsert(make_df(0, 100, "first"))
    assert len(table.partitions()) == 1
    keyed_table.upsert(make_df(50, 450_000, "second"))
    assert len(table.partitions()) == 5
    assert 60_000 < keyed_table.near(make_df(7, 8, "")).count() < 120_000
    keyed_table.upsert(make_df(200_000, 200_050, "third"))
    counts = collect_sorted_rows(table.read().groupBy("value").count())
    assert counts == [("first", 50), ("second", 449_900), ("third", 50)]


def test_range_partitioning_scans_input_once_before_write(spark, table):
    scan_count = spark.sparkContext.accumulator(0)

    def count_scans(batches):
        scan_count.add(1)
        yield from batches

    df = spark.range(0, 150_000, 1, 1).mapInArrow(count_scans, "id long")
    KeyedTable(table, ["id"]).replace(df)
    partition_sizes = [
        table.read([partition]).count() for partition in table.partitions()
    ]
    assert (
        partition_sizes == pytest.approx([50_000] * 3, rel=0.1)
        and sum(partition_sizes) == 150_000
    )
    assert scan_count.value == 2


def test_split_points_are_computed_only_for_potentially_oversized_ranges(
    spark, table, monkeypatch
):
    keyed_table = KeyedTable(table, ["id"])
    keyed_table.replace(spark.range(150_000))
    original_partitions = table.partitions()
    monkeypatch.setattr(
        "starloom.storage.keyed.even_cuts", even_cuts_spy := Mock(wraps=even_cuts)
    )
    keyed_table.upsert(spark.range(149_990, 150_010))
    assert even_cuts_spy.call_count == 0
    keyed_table.upsert(spark.range(150_000))
    assert even_cuts_spy.call_count == 1
    assert table.partitions() == original_partitions and table.read().count() == 150_010


@pytest.mark.parametrize(
    ("key", "n_rows"), [("NULL", 70_000), ("7", 70_000), ("id", 0)]
)
def test_range_partitioning_handles_null_keys_constant_key_and_empty_input(
    spark, table, key, n_rows
):
    df = spark.range(n_rows).select(expr(key).cast("long").alias("key"))
    keyed_table = KeyedTable(table, ["key"])
    keyed_table.replace(df)
    assert table.read().count() == n_rows
    keyed_table.upsert(df.limit(2))
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(df.limit(2))


def test_partitioned_refresh_drops_old_partitions_and_prunes_reads(spark, warehouse):
    def make_mart_df(*rows):
        return spark.createDataFrame(list(rows), "day date, shop string, sales int")

    first_day = date(1, 1, 1)
    second_day = date(2024, 3, 10)
    old_rows = [(first_day, "a/b %", 1), (second_day, "x", 2), (None, None, 3)]
    assert (
        collect_sorted_rows(
            warehouse.store("mart", make_mart_df(*old_rows), ["day", "shop"])
        )
        == old_rows
    )
    assert (
        collect_sorted_rows(warehouse.table("mart").read([("0001-01-01", "a/b %")]))
        == old_rows[:1]
    )
    with stopped_before_changing("mart"):
        warehouse.store("mart", make_mart_df((second_day, "y", 4)), ["day"])
    assert collect_sorted_rows(warehouse.read("mart")) == old_rows
    assert collect_sorted_rows(
        warehouse.store("mart", make_mart_df((second_day, "y", 4)), ["day"])
    ) == [(second_day, "y", 4)]
    assert warehouse.store("mart", make_mart_df(), ["day"]).collect() == []


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(table, pairs):
    table.append(pairs((1, "a")).drop("value"))
    table.append(pairs((2, "b")))
    assert collect_sorted_rows(table.read()) == [(1, None), (2, "b")]
    with pytest.raises(ValueError, match="stored as int"):
        table.append(pairs((3, "c")).withColumn("key", lit("three")))


def test_conflicting_commit_fails_without_overwriting_concurrent_write(table, pairs):
    with pytest.raises(FileExistsError), table.appending(pairs((1, "slow"))):
        table.append(pairs((2, "fast")))
    assert collect_sorted_rows(table.read()) == [(2, "fast")]


def test_export_partitions_and_never_overwrites(spark, pairs, tmp_path):
    location = str(tmp_path / "out")
    export(pairs((1, "a"), (2, "b")), location, partition_by=["value"])
    assert (tmp_path / "out" / "value=b").is_dir()
    with pytest.raises(Exception, match="already exists"):
        export(pairs((3, "c")), location)
    assert collect_sorted_rows(spark.read.parquet(location)) == [(1, "a"), (2, "b")]


def test_scratch_scope_removes_only_its_own_folders(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_folder = create_scratch_folder(spark)
        assert files.exists(spark, scoped_folder)
    assert not files.exists(spark, scoped_folder)
    assert scoped_folder.startswith(spark.conf.get(SHARED_FOLDER_SETTING, ""))
    assert unscoped_df.count() == 3


def test_materialize_with_cleanup_keeps_result_and_removes_intermediates(spark):
    intermediate_dfs = []

    def build_result():
        intermediate_dfs.append(materialize(spark.range(3)))
        return intermediate_dfs[0].select(F.sum("id"))

    assert collect_sorted_rows(materialize_with_cleanup(spark, build_result)) == [(3,)]
    assert not files.exists(spark, intermediate_dfs[0].inputFiles()[0])


def test_scratch_on_cluster_requires_shared_folder():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        create_scratch_folder(mock_spark)
