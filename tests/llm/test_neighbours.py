"""Test the binary-quantized nearest-neighbour index against brute-force search."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm import queries
from starloom.llm.neighbours import Quantizer, build_index
from tests.llm.support import read_sample_column, with_conflicting_columns
from tests.support.comparing import collect_sorted_rows


def make_vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def compute_recall(results, vectors, query_ids):
    """Return recall@10, asserting that scores and ranks are exact."""
    hits = 0
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        nearest_ids = [
            i for i in np.argsort(distances, kind="stable") if i != query_id
        ][:10]
        rows = sorted(row[1:] for row in results if row.query_id == query_id)
        assert [rank for rank, _, _ in rows] == list(range(1, 11))
        assert rows == sorted(rows, key=lambda row: (row[2], row[1]))
        assert all(
            score == pytest.approx(distances[vec_id], rel=1e-12)
            for _, vec_id, score in rows
        )
        hits += len({vec_id for _, vec_id, _ in rows} & set(nearest_ids))
    return hits / (10 * len(query_ids))


def test_recall_across_many_blocks_and_shards(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 24)) * rng.lognormal(size=(3000, 1))
    vectors += 20 * rng.normal(size=(5, 24))[rng.integers(5, size=3000)]
    vectors[::3] = vectors[0]
    vectors_df = make_vectors(spark, list(enumerate(vectors.tolist())))
    result_df = build_index(vectors_df).search(
        vectors_df.filter("vec_id % 10 = 0"), tile_values=256 * 200
    )
    assert compute_recall(result_df.collect(), vectors, range(0, 3000, 10)) >= 0.99


def test_lower_bounds_hold_and_prune_most_vectors():
    vectors = np.random.default_rng(0).normal(size=(20_000, 64))
    quantizer = Quantizer.around(vectors.mean(axis=0), 256, seed=0)
    codes = quantizer.encode(pa.array(vectors.tolist()))
    for query, lower_bounds in zip(
        vectors, quantizer.lower_bounds(vectors[:5], codes, 3.0), strict=False
    ):
        squared_distances = ((vectors - query) ** 2).sum(axis=1)
        assert (lower_bounds > squared_distances).mean() < 0.004
        assert (lower_bounds <= np.sort(squared_distances)[10]).mean() < 0.05


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [
        (1, [1.0, 0.0]),
        (3, [1.0, 1.0]),
        *[(2, [1.0, -1.0])] * 2,
        (None, [1.0, 0.0]),
    ]
    vectors_df = with_conflicting_columns(
        make_vectors(spark, rows + list(enumerate(invalid_vectors, 10))),
        "code",
        "block",
    )
    result_df = build_index(vectors_df).search(
        vectors_df.filter("vec_id = 1 or vec_id >= 10")
    )
    assert collect_sorted_rows(result_df) == [
        (1, 1, 2, 1.0),
        (1, 2, 2, 1.0),
        (1, 3, 3, 1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, [2.0, 3.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    vectors_df = make_vectors(spark, rows)
    assert build_index(vectors_df).search(vectors_df).collect() == []


def test_nearest_neighbours_query_on_sample_data(spark, larger_sample_tables):
    embeddings = read_sample_column(
        larger_sample_tables, "embeddings", "vec_id", "embedding"
    )
    vectors = np.array([embeddings[vec_id] for vec_id in range(len(embeddings))])
    results = queries.nearest_neighbours(spark, larger_sample_tables).collect()
    assert len(results) == 10 * math.ceil(len(vectors) / 100)
    assert compute_recall(results, vectors, range(0, len(vectors), 100)) >= 0.99
