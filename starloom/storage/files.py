"""Directory listing and small-file I/O through Spark's Hadoop FileSystem API.

Locations can be local paths, HDFS or any object store accessible to the cluster.
"""

from __future__ import annotations

from contextlib import closing
from dataclasses import dataclass
from datetime import datetime, timedelta
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileEntry:
    """Metadata for a file or folder. `modified_at` is in UTC."""

    name: str
    location: str
    is_folder: bool
    size: int
    modified_at: datetime


def resolve_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the absolute path including its scheme, as it appears in listings."""
    file_system, path = resolve_path(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    file_system, path = resolve_path(spark, location)
    return file_system.exists(path)


def get_file_entry(spark: SparkSession, location: str) -> FileEntry:
    """Return the metadata for a single file or folder."""
    file_system, path = _resolve_existing(spark, location)
    return _to_file_entry(file_system.getFileStatus(path))


def list_folder(spark: SparkSession, location: str) -> list[FileEntry]:
    """List a folder's entries in name order. Like Spark, skip names starting with `.` or `_`."""
    file_system, path = _resolve_existing(spark, location)
    entries = sorted(
        map(_to_file_entry, file_system.listStatus(path)), key=lambda entry: entry.name
    )
    return [entry for entry in entries if not entry.name.startswith((".", "_"))]


def list_subfolder_names(spark: SparkSession, location: str) -> list[str]:
    """List the names of a folder's subfolders, including hidden ones."""
    file_system, path = _resolve_existing(spark, location)
    statuses = file_system.listStatus(path)
    return sorted(
        status.getPath().getName() for status in statuses if status.isDirectory()
    )


def read_first_line(
    spark: SparkSession, location: str, max_bytes: int = 1 << 20
) -> str:
    """Read a text file's first line as Spark would: decompressed and with the BOM stripped.

    Raises ValueError if the line is `max_bytes` or longer, which is too long for a header.
    """
    file_system, path = resolve_path(spark, location)
    hadoop = spark._jvm.org.apache.hadoop
    codec = hadoop.io.compress.CompressionCodecFactory(file_system.getConf()).getCodec(
        path
    )
    line = hadoop.io.Text()
    with closing(file_system.open(path)) as raw_stream:
        stream = raw_stream if codec is None else codec.createInputStream(raw_stream)
        with closing(hadoop.util.LineReader(stream)) as reader:
            if reader.readLine(line, max_bytes, max_bytes) >= max_bytes:
                raise ValueError(
                    f"The first line of {location} has over {max_bytes} bytes"
                )
    return line.toString().removeprefix("\N{BYTE ORDER MARK}")


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, path = resolve_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def publish(spark: SparkSession, folder: str, name: str, contents: bytes) -> None:
    """Atomically create a small file. Raises FileExistsError if it already exists."""
    file_system, target_path = resolve_path(spark, f"{folder}/{name}")
    _, temp_path = resolve_path(spark, f"{folder}/.{name}.{uuid4().hex}")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(contents)
    if file_system.exists(target_path) or not file_system.rename(
        temp_path, target_path
    ):
        raise FileExistsError(f"{folder}/{name}")


def _resolve_existing(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    file_system, path = resolve_path(spark, location)
    if not file_system.exists(path):
        raise FileNotFoundError(f"No such file or folder: {location}")
    return file_system, path


def _to_file_entry(status: JavaObject) -> FileEntry:
    path = status.getPath()
    modified_at = datetime(1970, 1, 1) + timedelta(
        milliseconds=status.getModificationTime()
    )
    return FileEntry(
        path.getName(),
        path.toString(),
        status.isDirectory(),
        status.getLen(),
        modified_at,
    )
