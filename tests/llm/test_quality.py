"""Tests for the quality classifier against reference Gaussian densities and held-out labels."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from starloom.llm import queries
from starloom.llm.quality import STATISTICS, fit_quality_model, compute_text_statistics
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_corpus,
    generate_prose,
    read_sample_column,
    with_conflicting_columns,
)

HIGH_QUALITY_TEXTS = [generate_prose(seed, 40 + seed) for seed in range(60)]
# Synthetic low-quality texts.
LOW_QUALITY_TEXTS = [
    generate_prose(seed, 10).upper().replace(" ", "!! ") * (2 + seed % 5)
    for seed in range(20)
]
LABELS = [
    (doc_id, int(doc_id < len(HIGH_QUALITY_TEXTS)))
    for doc_id in range(len(HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS))
]


def make_labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_computes_statistics_for_short_text():
    empty_stats, stats = compute_text_statistics(
        pa.array(["", "To be or 42#\nto be or"])
    )
    assert not empty_stats.any()
    ratios = dict(zip(STATISTICS[2:], np.sin(stats[2:]) ** 2, strict=True))
    assert np.expm1(stats[:2]) == pytest.approx([7, 15 / 7])
    assert list(ratios.values()) == pytest.approx(
        [1, 4 / 7, 1 / 7, 1 / 5, 1 / 21, 2 / 21, 0, 1 / 21, 1 / 21]
    )


def test_log_densities_match_gaussians_with_covariance_shrinkage(spark):
    model = fit_quality_model(
        make_corpus(spark, HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS),
        make_labels(spark, LABELS),
        0.3,
        0.2,
    )
    features = compute_text_statistics(pa.array(HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS))
    features_by_class = features[60:], features[:60]
    pooled_cov = (
        sum(
            len(class_features) * np.cov(class_features.T, bias=True)
            for class_features in features_by_class
        )
        / 80
    )
    for class_features, gaussian in zip(features_by_class, model.classes, strict=True):
        blended_cov = 0.7 * np.cov(class_features.T, bias=True) + 0.3 * pooled_cov
        covariance = 0.8 * blended_cov + np.diag(0.2 * features.var(axis=0) + 1e-6)
        centered = features - class_features.mean(axis=0)
        distances = np.einsum(
            "ij,jk,ik->i", centered, np.linalg.inv(covariance), centered
        )
        expected = -(distances + np.linalg.slogdet(covariance).logabsdet) / 2
        assert gaussian.log_density(features) == pytest.approx(expected, rel=1e-6)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    edge_case_labels = [(None, 0), (0, None), (1, 7), (2, 1), (999, 0)]
    documents_df = with_conflicting_columns(
        make_corpus(spark, HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS), "quality", "x"
    )
    model = fit_quality_model(
        documents_df, make_labels(spark, LABELS + edge_case_labels)
    )
    assert model.prior_log_odds == pytest.approx(np.log(61 / 21))
    assert (
        collect_by_doc_id(model.keep(documents_df, 0.3), "text") == HIGH_QUALITY_TEXTS
    )

    scored_df = model.score(
        with_conflicting_columns(
            make_corpus(spark, [*EDGE_CASE_TEXTS, generate_prose(0, 200_000)]), "score"
        )
    )
    assert scored_df.columns == ["doc_id", "text", "a.b", "score"]
    scores = collect_by_doc_id(scored_df, "score")
    assert scores[0] == scores[1] and all(0 <= score <= 1 for score in scores)
    assert (
        model.keep(
            make_corpus(spark, HIGH_QUALITY_TEXTS[:1] * 3, [None, 1, 1]), 0.3
        ).count()
        == 3
    )


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_score_falls_back_to_prior_when_a_class_is_missing(spark, labels, score):
    model = fit_quality_model(
        make_corpus(spark, HIGH_QUALITY_TEXTS[: len(labels)]),
        make_labels(spark, labels),
    )
    assert (
        collect_by_doc_id(model.score(make_corpus(spark, EDGE_CASE_TEXTS)), "score")
        == [pytest.approx(score)] * 6
    )
    assert model.score(make_corpus(spark, [])).collect() == []


def test_held_out_labels_do_not_leak_into_training(spark):
    documents_df = make_corpus(spark, HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS)
    labels_df = make_labels(spark, LABELS)
    held_out_ids = [
        doc_id for doc_id, _ in LABELS if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    flipped_label = col("quality").bitwiseXOR(
        col("doc_id").isin(held_out_ids).cast("int")
    )
    baseline_model = queries.fit_quality_model_with_holdout(documents_df, labels_df)
    flipped_model = queries.fit_quality_model_with_holdout(
        documents_df, labels_df.withColumn("quality", flipped_label)
    )
    assert baseline_model.classes[0].mean == pytest.approx(
        flipped_model.classes[0].mean
    )


def test_held_out_accuracy_on_sample(spark, larger_sample_tables):
    labels = read_sample_column(larger_sample_tables, "labels", "doc_id", "quality")
    rows = queries.quality_scores(spark, larger_sample_tables).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    predictions_and_labels = [
        (row.predicted, labels[row.doc_id]) for row in held_out_rows
    ]
    assert (
        np.mean([predicted == label for predicted, label in predictions_and_labels])
        >= 0.95
    )
    assert (
        np.mean([predicted for predicted, label in predictions_and_labels if label])
        >= 0.98
    )
