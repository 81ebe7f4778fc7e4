"""Quality classifier using regularised quadratic discriminant analysis on text statistics.

Each class is modelled as a Gaussian with its own covariance, which is shrunk towards the
pooled covariance and towards a diagonal (Friedman, "Regularized discriminant analysis", 1989).
Fitting needs only sums over the labelled rows, so it uses all of them; scoring needs no shuffle.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, struct

from starloom.llm.expressions import with_struct_fields
from starloom.llm.words import RaggedArray, hash_words, hash_shingles
from starloom.llm.workers import get_text_bytes, make_text_udf

_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:?",
    "symbols": "!#$%&*+/<=>@\\^_`{|}~[]",
    "line_breaks": "\n",
}
STATISTICS = (
    "words",
    "word_length",
    "short_words",
    "distinct_words",
    "top_word",
    "repeated_trigrams",
    *_BYTE_CLASSES,
)

_SHORT_WORD_CHARS = 3
# Keeps the covariance positive definite when a feature is constant across all labelled rows.
_MIN_VARIANCE = 1e-6


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute the `STATISTICS` features for each text. An empty text yields all zeros.

    To bring the features closer to Gaussian, counts and lengths are log-transformed and
    proportions use the arcsine square root transform.
    """

    def arcsine_transform(count: np.ndarray, total: np.ndarray) -> np.ndarray:
        return np.arcsin(np.sqrt(count / np.maximum(total, 1)))

    words, lengths = hash_words(texts)
    vocabulary, word_counts = words.distinct()
    trigrams = hash_shingles(words, 3)
    columns = [
        np.log1p(words.sizes),
        np.log1p(words.reduce(np.add, lengths) / np.maximum(words.sizes, 1)),
        arcsine_transform(
            words.reduce(np.add, lengths <= _SHORT_WORD_CHARS), words.sizes
        ),
        arcsine_transform(vocabulary.sizes, words.sizes),
        arcsine_transform(vocabulary.reduce(np.maximum, word_counts - 1), words.sizes),
        arcsine_transform(
            trigrams.sizes - trigrams.distinct()[0].sizes, trigrams.sizes
        ),
    ]
    text_bytes = RaggedArray(*get_text_bytes(texts))
    for chars in _BYTE_CLASSES.values():
        is_member = np.isin(np.arange(256), list(chars.encode()))
        positions = np.flatnonzero(is_member[text_bytes.values])
        columns.append(
            arcsine_transform(
                np.diff(np.searchsorted(positions, text_bytes.offsets)),
                text_bytes.sizes,
            )
        )
    return np.column_stack(columns)


@dataclass(frozen=True)
class Gaussian:
    """Class-conditional Gaussian with a precomputed inverse Cholesky factor of its covariance."""

    mean: np.ndarray
    whitening: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> Gaussian:
        """Create a Gaussian from a mean and a positive definite covariance matrix."""
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density of each feature vector, up to an additive constant.

        This is -(squared Mahalanobis distance + log determinant of the covariance) / 2.
        """
        squared_distances = (((features - self.mean) @ self.whitening.T) ** 2).sum(
            axis=1
        )
        return np.log(np.diag(self.whitening)).sum() - squared_distances / 2


@dataclass(frozen=True)
class QualityModel:
    """Fitted classifier with the prior log odds of label 1 and the Gaussians of labels 0 and 1."""

    prior_log_odds: float
    classes: tuple[Gaussian, Gaussian] | None

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text. Texts must be non-null."""
        log_odds = np.full(len(texts), self.prior_log_odds)
        if self.classes:
            features = compute_text_statistics(texts)
            log_odds += self.classes[1].log_density(features) - self.classes[
                0
            ].log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """Add a `score` column between 0 and 1, computed solely from the row's full text.

        Null text is scored as an empty string.
        """
        return with_struct_fields(
            documents, struct(self._score(documents, text_col).alias("score"))
        )

    def keep(
        self, documents: DataFrame, min_score: float, text_col: str = "text"
    ) -> DataFrame:
        """Filter to rows scoring at least `min_score`, leaving the schema unchanged."""
        return documents.filter(self._score(documents, text_col) >= min_score)

    def _score(self, documents: DataFrame, text_col: str) -> Column:
        probability_udf = make_text_udf(
            documents.sparkSession,
            lambda texts: pa.array(self.probabilities(texts)),
            "double",
        )
        return probability_udf(text_col)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    pooling: float = 0.1,
    shrinkage: float = 0.1,
) -> QualityModel:
    """Fit a model on the `text` of documents whose `doc_id` has a `quality` of 0 or 1 in `labels`.

    `pooling` weights the pooled covariance in each class covariance, and `shrinkage` weights the
    overall variances. Null ids and other label values are ignored. Labels are deduplicated, and a
    document with both labels counts towards both classes. If either class is missing, every text
    scores the Laplace-smoothed proportion of label 1, which is 0.5 when there are no labels.
    """
    num_features = len(STATISTICS)

    def extract_features(texts: pa.Array) -> pa.Array:
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * num_features
        return pa.ListArray.from_arrays(offsets, compute_text_statistics(texts).ravel())

    # Extract features before the join to avoid shuffling the full texts.
    features_udf = make_text_udf(
        documents.sparkSession, extract_features, "array<double>"
    )
    valid_labels = (
        labels.filter(col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    )
    training_data = documents.select("doc_id", features_udf("text").alias("x")).join(
        valid_labels, "doc_id"
    )
    counts, means, covariances = _compute_class_moments(training_data, num_features)

    prior_log_odds = math.log((counts[1] + 1) / (counts[0] + 1))
    if not counts.all():
        return QualityModel(prior_log_odds, None)
    class_weights = counts / counts.sum()
    pooled = np.tensordot(class_weights, covariances, 1)
    shrinkage_target = np.diag(
        np.diag(pooled) + class_weights @ (means - class_weights @ means) ** 2
    )
    blended = (1 - pooling) * covariances + pooling * pooled
    shrunk = (
        (1 - shrinkage) * blended
        + shrinkage * shrinkage_target
        + _MIN_VARIANCE * np.eye(num_features)
    )
    return QualityModel(prior_log_odds, tuple(map(Gaussian.of, means, shrunk)))


def _compute_class_moments(
    training_data: DataFrame, num_features: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the count, mean and covariance of `x` for each of the two labels."""
    x = col("x")
    pairs = list(combinations_with_replacement(range(num_features), 2))
    moments = training_data.groupBy("quality").agg(
        F.count("*"),
        array(*[avg(x[i]) for i in range(num_features)]),
        array(*[avg(x[i] * x[j]) for i, j in pairs]),
    )
    counts = np.zeros(2)
    means = np.zeros((2, num_features))
    covariances = np.zeros((2, num_features, num_features))
    rows, columns = np.array(pairs).T
    for quality, count, mean, second_moments in moments.collect():
        label = int(quality)
        counts[label], means[label] = count, mean
        covariances[label, rows, columns] = covariances[label, columns, rows] = (
            second_moments
        )
        covariances[label] -= np.outer(mean, mean)
    return counts, means, covariances
