"""Deterministic k-means clustering, independent of row order and partitioning."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    log,
    min_by,
    shiftrightunsigned,
    sqrt,
    try_divide,
    xxhash64,
)

_NUM_INIT_TRIALS = 8
_MAX_ITERATIONS = 200


def cluster(
    df: DataFrame,
    feature_cols: Sequence[str],
    k: int,
    seed: int = 0,
    tolerance: float = 0.005,
) -> DataFrame:
    """Run k-means and add each row's `cluster_no` and `distance` to its cluster mean.

    Produces `k` non-empty clusters, or one per distinct point if there are fewer. Lloyd's algorithm
    runs until the fraction of reassigned rows is at most `tolerance`. Every iteration scans all of
    `df`, so it should be materialised.
    """
    if df.isEmpty():
        return df.withColumns({"cluster_no": lit(0), "distance": lit(0.0)})

    centroids = _init_centroids(df, feature_cols, k, seed)
    means, all_nonempty, _ = _run_lloyd_iteration(
        df, feature_cols, centroids, centroids
    )
    for _ in range(_MAX_ITERATIONS):
        next_means, next_all_nonempty, reassigned_frac = _run_lloyd_iteration(
            df, feature_cols, means, centroids
        )
        if all_nonempty and reassigned_frac <= tolerance:
            break
        centroids = means
        means = next_means
        all_nonempty = next_all_nonempty
    else:
        raise RuntimeError(
            f"the clusters have not settled after {_MAX_ITERATIONS} passes"
        )

    squared_distances = _squared_distances(feature_cols, means)
    return df.withColumn(
        "cluster_no", _nearest_centroid(feature_cols, centroids)
    ).withColumn("distance", sqrt(get(squared_distances, "cluster_no")))


def _run_lloyd_iteration(
    df: DataFrame,
    feature_cols: Sequence[str],
    centroids: np.ndarray,
    prev_centroids: np.ndarray,
) -> tuple[np.ndarray, bool, float]:
    """Return the new means, whether all clusters are non-empty, and the reassigned row fraction.

    Empty clusters are reinitialised at the row farthest from its assigned centroid.
    """
    cluster_no = col("cluster_no")
    min_sq_distance = array_min(_squared_distances(feature_cols, centroids))
    cluster_stats = (
        df.withColumn("cluster_no", _nearest_centroid(feature_cols, centroids))
        .groupBy(cluster_no)
        .agg(
            count("*").alias("size"),
            count_if(
                cluster_no != _nearest_centroid(feature_cols, prev_centroids)
            ).alias("moved"),
            array(*[avg(name) for name in feature_cols]).alias("mean"),
            F.max(array(min_sq_distance, *feature_cols)).alias("farthest"),
        )
        .collect()
    )
    means = np.tile(max(row.farthest for row in cluster_stats)[1:], (len(centroids), 1))
    means[[row.cluster_no for row in cluster_stats]] = [
        row.mean for row in cluster_stats
    ]
    reassigned_frac = sum(row.moved for row in cluster_stats) / sum(
        row.size for row in cluster_stats
    )
    return means, len(cluster_stats) == len(centroids), reassigned_frac


def _squared_distances(feature_cols: Sequence[str], centroids: np.ndarray) -> Column:
    def squared_distance_to(centroid: np.ndarray) -> Column:
        squares = [
            f"pow(`{name}` - {value}D, 2)"
            for name, value in zip(feature_cols, centroid.tolist())
        ]
        return expr(" + ".join(squares))

    return array(*[squared_distance_to(centroid) for centroid in centroids])


def _nearest_centroid(feature_cols: Sequence[str], centroids: np.ndarray) -> Column:
    distances = _squared_distances(feature_cols, centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _init_centroids(
    df: DataFrame, feature_cols: Sequence[str], k: int, seed: int
) -> np.ndarray:
    """Return the best of several k-means++ trials. Each full scan adds a centroid to every trial.

    Each row gets a hash-derived exponential sampling key whose rate is its squared distance to the
    nearest existing centroid. Taking the smallest key samples rows in proportion to that distance.
    """

    def min_sq_distance(centroids: list) -> Column:
        return (
            array_min(_squared_distances(feature_cols, np.array(centroids)))
            if centroids
            else lit(1)
        )

    def sample_centroid(trial_no: int, centroids: list) -> Column:
        row_hash = xxhash64(lit([seed, trial_no, len(centroids)]), *feature_cols)
        exp_variate = -log((shiftrightunsigned(row_hash, 11) + 1) / 2.0**53)
        return min_by(
            array(*feature_cols), try_divide(exp_variate, min_sq_distance(centroids))
        )

    trials: list[list] = [[] for _ in range(_NUM_INIT_TRIALS)]
    for _ in range(k):
        sampled = df.agg(
            *(
                sample_centroid(trial_no, centroids)
                for trial_no, centroids in enumerate(trials)
            )
        ).first()
        trials = [
            centroids + [point] if point else centroids
            for centroids, point in zip(trials, sampled)
        ]
    # Round to single precision so that summation order does not break ties between trials.
    costs = df.agg(
        *(F.sum(min_sq_distance(centroids)).cast("float") for centroids in trials)
    ).first()
    return np.array(trials[int(np.argmin(costs))])
