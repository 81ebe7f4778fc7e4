"""Small corpora and helpers for testing the corpus operators."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [None, "", " \t\n", "x", "﻿Été 😀 漢字かな İ", "same " * 3000]


def generate_prose(seed: int, words: int) -> str:
    """Generate sentences of random words. Texts with different seeds almost never share words."""
    rng = random.Random(seed)
    random_words = [
        "".join(rng.choices("aeioubdklmnrst", k=rng.randint(4, 8)))
        for _ in range(words)
    ]
    return " ".join(word + "." * (i % 9 == 8) for i, word in enumerate(random_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_corpus(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Create a documents DataFrame from `texts`, numbered from 0 unless `ids` is given."""
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's, plus one whose name needs quoting."""
    return df.withColumns({name: lit("extra") for name in (*names, "a.b")})


def read_sample_column(source_dir: str, table_name: str, key: str, column: str) -> dict:
    table = pq.read_table(Path(source_dir) / f"{table_name}.parquet")
    return dict(zip(table[key].to_pylist(), table[column].to_pylist(), strict=True))


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    return [row[column] for row in sorted(df.collect(), key=lambda row: row.doc_id)]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_or_shuffle(df: DataFrame) -> None:
    """Assert that the physical plan contains no Python UDFs or shuffles."""
    assert not re.search("EvalPython|InPandas|InArrow|Exchange", get_executed_plan(df))
