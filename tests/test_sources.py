"""Tests for reading source tables, CSV files and databases."""

from __future__ import annotations

import gzip
from dataclasses import replace

import pytest
from starloom.schemas import RAW_ORDERS, RAW_TRIPS, TAXI_ZONES, Source
from starloom.sources.deliveries import find_deliveries, read_records
from starloom.sources.tables import conform_to_schema, read_location
from tests.support.comparing import collect_sorted_rows
from tests.support.rows import order, trip, write_csv
from tests.support.sessions import settings


def read_landing_records(spark, landing_dir, columns):
    return read_records(spark, find_deliveries(spark, str(landing_dir)), columns)


def test_source_is_cast_to_schema_and_requires_all_columns(spark):
    zones_df = spark.sql(
        "SELECT 'x' AS extra, '7' AS zone_id, 'Pier' AS zone_name, 'East' AS borough"
    )
    zones_df.createOrReplaceTempView("zones_in_the_catalog")
    result_df = read_location(spark, "zones_in_the_catalog", TAXI_ZONES, "table")
    assert collect_sorted_rows(result_df) == [("x", 7, "Pier", "East")]
    with pytest.raises(ValueError, match="lacks the columns borough"):
        conform_to_schema(zones_df.drop("borough"), TAXI_ZONES)


def test_each_delivery_is_parsed_with_its_own_header(spark, tmp_path):
    write_csv(
        tmp_path / "1 [odd]+100%é.csv", ["1,2,3", "", '"x,""y""", ', "4"], header="a,b"
    )
    (tmp_path / "2.csv").write_bytes(
        '\N{BYTE ORDER MARK}"b",a,b\r\n1,2,3\r\n,NULL,'.encode()
    )
    (tmp_path / "3.csv.gz").write_bytes(gzip.compress(b"A,b\n1,2\n"))
    (tmp_path / "4.csv").touch()
    write_csv(tmp_path / ".still-uploading.csv", ["9,9"], header="a,b")
    assert collect_sorted_rows(
        read_landing_records(spark, tmp_path, ["a", "b"]),
        "file_id",
        "line_no",
        "a",
        "b",
    ) == [
        (1, 1, "1", "2"),
        (1, 3, 'x,"y"', " "),
        (1, 4, "4", None),
        (2, 1, "2", "3"),
        (2, 2, "NULL", None),
        (3, 1, None, "2"),
    ]


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_all_files_are_read_regardless_of_uri_scheme(spark, tmp_path, scheme):
    part_paths = [tmp_path / "big" / f"part-{n:02}.csv" for n in range(1, 41)]
    for part_number, path in enumerate(part_paths, start=1):
        write_csv(path, [str(part_number)], header="n")
    (discovered_delivery,) = find_deliveries(spark, f"{scheme}{tmp_path}")
    explicit_delivery = replace(
        discovered_delivery, parts=tuple(f"{scheme}{path}" for path in part_paths)
    )
    for delivery in (discovered_delivery, explicit_delivery):
        records_df = read_records(spark, [delivery], ["n"])
        assert collect_sorted_rows(records_df, "line_no", "n") == [
            (n, str(n)) for n in range(1, 41)
        ]


def test_directory_as_part_file_raises_instead_of_being_skipped(spark, tmp_path):
    write_csv(tmp_path / "a.csv", ["1"], header="n")
    (delivery,) = find_deliveries(spark, str(tmp_path))
    with pytest.raises(Exception, match="Is a directory"):
        read_records(spark, [replace(delivery, parts=(str(tmp_path),))], ["n"])


def test_line_numbers_are_contiguous_across_splits_and_part_files(
    spark, tmp_path, as_if_large
):
    write_csv(
        tmp_path / "big" / "part-1.csv", [f"{n},x" for n in range(1, 501)], header="n,x"
    )
    write_csv(
        tmp_path / "big" / "part-2.csv",
        [f"x,{n}" for n in range(501, 901)],
        header="x,n",
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        records_df = read_landing_records(spark, tmp_path, ["n"])
    assert collect_sorted_rows(records_df, "line_no", "n") == [
        (n, str(n)) for n in range(1, 901)
    ]
