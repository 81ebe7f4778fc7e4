"""Fault injection: interrupt a job after it writes data files but before it commits them."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from starloom.storage import files


@contextmanager
def stopped_before_changing(table_name: str) -> Iterator[None]:
    """Inject a failure just before a commit to `table_name` and assert that the block raises."""
    original_publish = files.publish

    def publish_or_fail(
        spark: SparkSession, directory: str, name: str, contents: bytes
    ) -> None:
        if directory.endswith(f"/{table_name}/versions"):
            raise InterruptedError("stopped by the test")
        original_publish(spark, directory, name, contents)

    with (
        patch.object(files, "publish", publish_or_fail),
        pytest.raises(Exception, match="stopped by the test"),
    ):
        yield
