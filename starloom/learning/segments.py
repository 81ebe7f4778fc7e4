"""Trip segmentation with k-means, as an alternative to the fixed short/long split."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    lit,
    struct,
    when,
)

from starloom.concurrency import run_concurrently
from starloom.learning.tariff import filter_plausible_trips
from starloom.storage.scratch import materialize, scratch_scope

FEATURE_COLUMNS = ["trip_distance", "fare_amount", "trip_duration_min"]

# K-means can reach a poor local optimum or leave a cluster empty, so keep the best of several runs.
_SEEDS = (1, 2, 3)

# Convergence requires this fraction of trips to be nearest to the mean of their own cluster.
STABILITY_THRESHOLD = 0.99


def segment_trips(trips: DataFrame, n_segments: int = 5) -> DataFrame:
    """Assign each plausible trip a `segment`, numbered from 1 by ascending mean distance.

    The features are the standardised logs of distance, fare and duration. Trips with identical
    features become one weighted point, which is equivalent but makes each iteration much cheaper.
    """
    plausible_trips = filter_plausible_trips(trips)
    with scratch_scope():
        points = materialize(plausible_trips.groupBy(*FEATURE_COLUMNS).count())
        clusters = min(n_segments, points.count())
        if clusters < 2:
            return plausible_trips.select("trip_id", lit(1).alias("segment"))
        features = _standardised_logs(points)
        points = points.withColumn("features", features)
        fit_tasks = [partial(_fit_kmeans, points, clusters, seed) for seed in _SEEDS]
        _, best_centres = min(run_concurrently(trips.sparkSession, *fit_tasks))
        centres, cluster_order = _refine_clusters(points, clusters, best_centres)
    segment = array_position(
        lit(cluster_order), _nearest_centre(centres)["cluster"]
    ).cast("int")
    return plausible_trips.withColumn("features", features).select(
        "trip_id", segment.alias("segment")
    )


def _weighted_mean(value: Column) -> Column:
    return F.sum(value * col("count")) / F.sum("count")


def _standardised_logs(points: DataFrame) -> Column:
    logs = [F.log(name) for name in FEATURE_COLUMNS]
    means = points.agg(*map(_weighted_mean, logs)).first()
    centred = [log - mean for log, mean in zip(logs, means, strict=True)]
    # Detect constant features by range, since floating-point variance may not be exactly 0.
    scales = points.agg(
        *[
            when(
                F.max(value) > F.min(value), _weighted_mean(value * value) ** -0.5
            ).otherwise(0)
            for value in centred
        ]
    ).first()
    return array(*[value * scale for value, scale in zip(centred, scales, strict=True)])


def _fit_kmeans(
    points: DataFrame, clusters: int, seed: int
) -> tuple[float, list[list[float]]]:
    """Fit k-means with one seed and return the training cost and cluster centres."""
    vectors = points.withColumn("features", array_to_vector("features"))
    model = KMeans(k=clusters, weightCol="count", seed=seed, tol=0.01, maxIter=200).fit(
        vectors
    )
    return model.summary.trainingCost, [
        centre.tolist() for centre in model.clusterCenters()
    ]


def _nearest_centre(centres: list[list[float]]) -> Column:
    """Return a struct of the squared `distance` to the nearest centre and its `cluster` ID."""
    distances = [
        sum((col("features")[axis] - value) ** 2 for axis, value in enumerate(centre))
        for centre in centres
    ]
    candidates = [
        struct(distance.alias("distance"), lit(cluster_id).alias("cluster"))
        for cluster_id, distance in enumerate(distances)
    ]
    return array_min(array(*candidates))


def _refine_clusters(
    points: DataFrame, clusters: int, centres: list[list[float]]
) -> tuple[list[list[float]], list[int]]:
    """Run k-means iterations until all clusters are non-empty and assignments are stable.

    Return the centres and the cluster IDs sorted by mean trip distance. Every iteration lowers
    the cost, which guarantees termination.
    """
    while True:
        summaries = _summarise_clusters(points, centres)
        means = [cluster.mean for cluster in summaries]
        if len(summaries) < clusters:
            centres = [*means, max(cluster.farthest for cluster in summaries).features]
            continue
        is_stable = (
            _nearest_centre(centres)["cluster"] == _nearest_centre(means)["cluster"]
        )
        if (
            points.agg(_weighted_mean(is_stable.cast("int"))).first()[0]
            >= STABILITY_THRESHOLD
        ):
            return centres, sorted(
                range(clusters), key=lambda cluster_id: summaries[cluster_id].miles
            )
        centres = means


def _summarise_clusters(points: DataFrame, centres: list[list[float]]) -> list[Row]:
    """Return each non-empty cluster's mean, mean miles and farthest point, sorted by cluster ID."""
    means = [
        _weighted_mean(col("features")[axis]) for axis in range(len(FEATURE_COLUMNS))
    ]
    summaries = (
        points.withColumn("nearest", _nearest_centre(centres))
        .groupBy("nearest.cluster")
        .agg(
            array(*means).alias("mean"),
            _weighted_mean(col("trip_distance").cast("double")).alias("miles"),
            F.max(struct("nearest.distance", "features")).alias("farthest"),
        )
    )
    return sorted(summaries.collect())
