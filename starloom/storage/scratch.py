"""Materialize intermediate results on shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starloom.storage import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_RUN_ID = uuid4().hex
_cleanups: ContextVar[ExitStack | None] = ContextVar("scratch_cleanups", default=None)


def get_application_folder(spark: SparkSession) -> str:
    """Get or create this run's folder on shared storage. It is deleted on application exit."""
    location = f"{_get_shared_folder(spark)}/starloom-{_RUN_ID}"
    file_system, path = files.resolve_path(spark, location)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return location


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder that is deleted when the enclosing `scratch_scope` or the job ends."""
    location = f"{get_application_folder(spark)}/{uuid4().hex}"
    file_system, path = files.resolve_path(spark, location)
    file_system.mkdirs(path)
    if (cleanups := _cleanups.get()) is not None:
        cleanups.callback(file_system.delete, path, True)
    return location


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block on exit.

    Use around steps that persist their output, so long-running streams do not accumulate files.
    """
    with ExitStack() as cleanups:
        cleanups.callback(_cleanups.reset, _cleanups.set(cleanups))
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch table and read it back, truncating its lineage.

    Unlike caching, this survives executor loss. Unlike `checkpoint()`, it gives downstream steps
    column pruning and accurate size statistics for join planning.
    """
    return _write_and_read_back(df, create_scratch_folder(df.sparkSession))


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_df` and delete intermediate scratch and shuffle files."""
    location = create_scratch_folder(spark)
    with scratch_scope(), _eager_shuffle_cleanup(spark):
        return _write_and_read_back(build_df(), location)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete each job's shuffle files when it ends instead of waiting for garbage collection."""
    if spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)


def _write_and_read_back(df: DataFrame, location: str) -> DataFrame:
    df.write.mode("append").parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def _get_shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.split("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
    )
