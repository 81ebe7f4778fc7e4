"""Helpers for running this package's Arrow code in Spark tasks on size-bounded slices."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path
from threading import Lock
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from starloom.storage import files
from starloom.storage.scratch import get_application_folder

# Intermediate arrays are tens of times larger than the input text, so slice it to bound memory.
SLICE_BYTES = 1 << 20
_ROW_BYTES = 16

_SHIP_LOCK = Lock()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable in tasks, whether or not the executors have it installed."""
    with _SHIP_LOCK:
        _ship_once(spark.sparkContext, get_application_folder(spark))


def make_text_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that maps non-null text arrays to one result per row.

    Before `func` is called, nulls are replaced with empty strings and invalid UTF-8 with U+FFFD.
    """
    ship_library(spark)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(*slices) for slices in iter_text_slices(*columns)]
        )

    udf = arrow_udf(apply, return_type)
    return lambda *texts: udf(*map(make_valid_utf8, texts))


def iter_text_slices(*columns: pa.Array) -> Iterator[list[pa.Array]]:
    """Yield row slices with about `SLICE_BYTES` of text. An oversized row gets its own slice."""
    sizes = np.sum(
        [pc.binary_length(texts).fill_null(0) for texts in columns], 0, np.int64
    )
    offsets, start = lengths_to_offsets(sizes + _ROW_BYTES), 0
    while start < len(sizes):
        stop = max(
            start + 1, np.searchsorted(offsets, offsets[start] + SLICE_BYTES) - 1
        )
        yield [texts[start:stop].fill_null("") for texts in columns]
        start = stop


def get_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' concatenated UTF-8 bytes, along with their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


@cache
def _ship_once(context: SparkContext, folder: str) -> None:
    package = Path(__file__).parents[1]
    if not package.is_dir():
        # The library was submitted as an archive, which Spark already distributes to executors.
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package.rglob("*.py")):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    archive_name = f"{package.name}-{uuid4().hex}.zip"
    files.publish(SparkSession.active(), folder, archive_name, buffer.getvalue())
    context.addPyFile(f"{folder}/{archive_name}")
