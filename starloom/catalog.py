"""Registry of queries by name, used by the CLI and the tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starloom.history import queries as history
from starloom.ingest import queries as ingest
from starloom.learning import queries as learning
from starloom.plans import queries as plans
from starloom.quality import queries as quality
from starloom.reports import queries as reports
from starloom.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (plans, ingest, history, quality, reports, streaming, learning)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
