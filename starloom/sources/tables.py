"""Read source tables from files or the catalog and enforce their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.schemas import Source
from starloom.storage import files
from starloom.storage.table import Table

# By default, a file stream ignores new files modified more than a week before the latest file.
NO_FILE_AGE_LIMIT = {"maxFileAge": "36500d"}


def read_source(spark: SparkSession, source_dir: str, source: Source) -> DataFrame:
    """Read the file or folder `<source_dir>/<name>.parquet`.

    `source_dir` may also be a warehouse into which the source was loaded or extracted.
    """
    table = Table(spark, f"{source_dir}/{source.name}")
    if table.exists():
        return conform_to_schema(table.read(), source)
    return read_location(spark, f"{source_dir}/{source.name}.parquet", source)


def read_location(
    spark: SparkSession, location: str, source: Source, source_format: str = "parquet"
) -> DataFrame:
    """Read a source from files of any self-describing format, or from a catalog `table`."""
    if source_format == "table":
        return conform_to_schema(spark.table(location), source)
    return conform_to_schema(spark.read.format(source_format).load(location), source)


def stream_source(
    spark: SparkSession,
    source_dir: str,
    source: Source,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read `<source_dir>/<name>.parquet` as a stream that processes each new file once.

    The path must exist. Warehouse tables cannot be streamed because their files may be rewritten.
    """
    if not files.exists(spark, f"{source_dir}/{source.name}.parquet"):
        raise FileNotFoundError(f"A stream needs {source.name}.parquet in {source_dir}")
    reader = spark.readStream.schema(source.schema).options(**NO_FILE_AGE_LIMIT)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A file stream rejects a path to a single file, but accepts a glob pattern that matches one.
    return reader.parquet(f"{source_dir}/{{{source.name}.parquet}}")


def conform_to_schema(df: DataFrame, source: Source) -> DataFrame:
    """Cast columns to their declared types and pass undeclared columns through unchanged.

    Missing columns raise an error. Passing the schema to the reader would fill them with nulls.
    """
    actual_types = dict(df.dtypes)
    missing = [name for name in source.columns if name not in actual_types]
    if missing:
        raise ValueError(f"Source {source.name} lacks the columns {', '.join(missing)}")
    casts = {
        column.name: col(column.name).cast(column.dataType)
        for column in source.schema
        if actual_types[column.name] != column.dataType.simpleString()
    }
    return df.withColumns(casts) if casts else df


def create_inline_table(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame of job arguments whose size is known to the optimizer."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )
