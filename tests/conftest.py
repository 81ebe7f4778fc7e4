"""Shared fixtures. `TEST_DATA_DIR` is the directory containing sf0.001, sf0.01 and sf0.1."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starloom.storage.warehouse import Warehouse
from tests.support.awkward import write_edge_case_tables, write_empty_tables
from tests.support.sessions import LARGE_DATA_SETTINGS, build_local_session, settings


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return build_local_session()


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def larger_sample_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    source_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(source_dir)
    return str(source_dir)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    source_dir = tmp_path_factory.mktemp("empty")
    write_empty_tables(source_dir)
    return str(source_dir)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with settings(spark, LARGE_DATA_SETTINGS):
        yield
