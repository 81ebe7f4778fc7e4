"""Linear regression with Huber loss and a fixed threshold of 1.

MLlib's Huber regression estimates a scale jointly with the coefficients, so its objective differs.
Each iteration here evaluates several candidate steps in one Spark aggregation and collects only a
few sums per candidate to the driver. Intended for a small number of features.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, lit, posexplode, when

from starloom.storage.scratch import materialize, scratch_scope

# A fit typically converges in about ten iterations. Not converging within this limit is an error.
MAX_PASSES = 1000

# Convergence tolerances on the duality gap, which bounds how far the mean loss is from optimal.
RELATIVE_TOLERANCE = 5e-4
ABSOLUTE_TOLERANCE = 5e-7


@dataclass(frozen=True)
class HuberFit:
    """The intercept and one coefficient per feature, fitted on `rows` rows."""

    features: Sequence[str]
    coefficients: Sequence[float]
    rows: int
    mean_loss: float

    def prediction(self) -> Column:
        """Return the prediction expression for any DataFrame with the feature columns."""
        return _linear_predictor(lit(list(self.coefficients)), self.features)


def fit_huber(rows: DataFrame, label: str, features: Sequence[str]) -> HuberFit | None:
    """Minimise mean Huber loss (r*r/2 if |r| <= 1, else |r| - 1/2). Return None for empty input.

    An iteratively reweighted least squares (IRLS) step always lowers the loss, but slowly. A Newton
    step is fast near the optimum, but can overshoot. Momentum from the last two updates speeds up
    ill-conditioned fits caused by extreme outliers. Each iteration takes the lowest-loss step.
    """
    with scratch_scope():
        columns = [col(name).cast("double") for name in (label, *features)]
        points = materialize(
            rows.groupBy(label, *features).count().select(*columns, "count")
        )
        coefficients = np.zeros(len(features) + 1)
        trials = _evaluate_candidates(
            points, label, features, coefficients, [coefficients]
        )
        if not trials:
            return None
        stats, history = trials[0], [coefficients, coefficients, coefficients]
        for _ in range(MAX_PASSES):
            irls_step, newton_step = _solve_normal_equations(
                stats.reweighted, stats.pull
            ), _solve_normal_equations(stats.curvature, stats.pull)
            momentum = coefficients - history[-3]
            steps = (
                irls_step,
                irls_step + momentum,
                irls_step + 8 * momentum,
                newton_step,
            )
            candidates = [coefficients + step for step in steps]
            trials = _evaluate_candidates(
                points, label, features, coefficients, candidates
            )
            stats = min(trials, key=lambda trial: trial.loss)
            coefficients = candidates[stats.trial]
            history.append(coefficients)
            duality_gap = stats.loss - _loss_lower_bound(trials[0])
            if (
                duality_gap
                <= RELATIVE_TOLERANCE * stats.loss + ABSOLUTE_TOLERANCE * stats.rows
            ):
                break
        else:
            raise ArithmeticError(
                f"The fit of {label} is unproven after {MAX_PASSES} passes"
            )
    return HuberFit(
        features, coefficients.tolist(), stats.rows, stats.loss / stats.rows
    )


def _evaluate_candidates(
    points: DataFrame,
    label: str,
    features: Sequence[str],
    start: np.ndarray,
    candidates: Sequence[np.ndarray],
) -> list[Row]:
    """Compute each candidate's loss and the aggregates for the next steps and the dual bound."""
    residual = col("residual")
    weight = col("weight")
    dual = col("dual")
    terms = [lit(1.0), *map(col, features)]
    is_inlier = F.abs(residual) <= 1
    loss = when(is_inlier, residual * residual / 2).otherwise(F.abs(residual) - 0.5)

    def weighted_sum(value: Column) -> Column:
        return F.sum(value * col("count"))

    def moments(factor: Column) -> Column:
        pairs = zip(*np.triu_indices(len(terms)), strict=True)
        return array(*[weighted_sum(factor * terms[i] * terms[j]) for i, j in pairs])

    def huber_weight(error: Column) -> Column:
        return 1 / greatest(F.abs(error), lit(1.0))

    exploded_candidates = posexplode(
        lit([candidate.tolist() for candidate in candidates])
    )
    start_residual = col(label) - _linear_predictor(lit(start.tolist()), features)
    trials = (
        points.select("*", exploded_candidates.alias("trial", "coefficients"))
        .withColumn(
            "residual", col(label) - _linear_predictor(col("coefficients"), features)
        )
        .withColumns(
            {
                "weight": huber_weight(residual),
                "dual": huber_weight(start_residual) * residual,
            }
        )
        .groupBy("trial")
        .agg(
            F.sum("count").alias("rows"),
            weighted_sum(loss).alias("loss"),
            array(*[weighted_sum(weight * residual * term) for term in terms]).alias(
                "pull"
            ),
            moments(weight).alias("reweighted"),
            moments(is_inlier.cast("double")).alias("curvature"),
            weighted_sum(dual * residual).alias("dual_gain"),
            weighted_sum(dual * dual).alias("dual_squares"),
            F.max(F.abs(dual)).alias("dual_peak"),
        )
    )
    return sorted(trials.collect(), key=lambda row: row.trial)


def _loss_lower_bound(irls_stats: Row) -> float:
    """Return a lower bound on the optimal loss.

    The weighted residuals after a least-squares step are orthogonal to the features. Scaled into
    [-1, 1] they are a feasible point of the dual problem, whose value bounds the loss from below.
    """
    scale = 1 / max(irls_stats.dual_peak, 1.0)
    return scale * irls_stats.dual_gain - scale * scale * irls_stats.dual_squares / 2


def _solve_normal_equations(
    upper_triangle: Sequence[float], rhs: Sequence[float]
) -> np.ndarray:
    matrix = np.zeros((len(rhs), len(rhs)))
    matrix[np.triu_indices(len(rhs))] = upper_triangle
    matrix += np.triu(matrix, 1).T
    scale = np.sqrt(np.where(matrix.diagonal() > 0, matrix.diagonal(), 1))
    return (
        np.linalg.lstsq(matrix / np.outer(scale, scale), rhs / scale, rcond=None)[0]
        / scale
    )


def _linear_predictor(coefficients: Column, features: Sequence[str]) -> Column:
    products = (coefficients[i] * col(name) for i, name in enumerate(features, start=1))
    return sum(products, start=coefficients[0])
