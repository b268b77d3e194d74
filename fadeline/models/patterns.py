"""Cross-cell analysis: similarity search, fade curve clustering and PCA of voltage curves."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, forall, lit, when

from fadeline import workspace
from fadeline.analytics.curves import POINTS_PER_CYCLE, resample_cycles
from fadeline.functions.numbers import ratio_if_positive
from fadeline.operators import scans
from fadeline.operators.clustering import cluster
from fadeline.operators.neighbours import nearest_neighbours
from fadeline.schema import CELL, CYCLE

COMPONENT_SCHEMA = pa.schema(
    {
        "component": pa.int32(),
        "point_no": pa.int32(),
        "mean_voltage": pa.float64(),
        "explained_share": pa.float64(),
        "loading": pa.float64(),
    }
)


def similar_cells(
    health: DataFrame, k: int = 5, cycles: Sequence[int] = (2, 4, 6, 8, 10)
) -> DataFrame:
    """Find each cell's `k` nearest neighbours by SOH at `cycles`, skipping cells missing any."""
    cycle = col("cycle_number")
    soh_vectors = (
        health.filter(cycle.isin(*cycles))
        .groupBy(col("cell_id").alias("id"))
        .agg(
            array(*[_value_where(cycle == number, "soh") for number in cycles]).alias(
                "vector"
            )
        )
        .filter(forall("vector", lambda soh: soh.isNotNull()))
    )
    return nearest_neighbours(soh_vectors, k).withColumnRenamed("id", "cell_id")


def fade_shapes(
    smoothed: DataFrame, n_steps: int = 4, min_points: int = 10
) -> DataFrame:
    """Sample each cell's smoothed capacity at evenly spaced rows, normalised by its first value."""
    row_count = scans.total(lit(1))
    points = workspace.materialize(smoothed.select(*CYCLE, "smoothed"))

    def capacity_at(step: int) -> Column:
        return _value_where(
            expr(f"rank - 1 = (n - 1) * {step} div {n_steps}"), "smoothed"
        )

    shape_cols = [
        ratio_if_positive(capacity_at(step), capacity_at(0)).alias(f"shape_{step}")
        for step in range(1, n_steps + 1)
    ]
    ranked = scans.scan_cell_cycles(
        points, running={"rank": row_count}, overall={"n": row_count}
    )
    return (
        ranked.filter(col("n") >= min_points).groupBy(*CELL).agg(*shape_cols).dropna()
    )


def cluster_fade_shapes(smoothed: DataFrame, k: int = 4) -> DataFrame:
    """Cluster cells into `k` degradation patterns by their fade shapes."""
    shapes = workspace.materialize(fade_shapes(smoothed))
    return cluster(shapes, shapes.drop(*CELL).columns, k)


def voltage_components(samples: DataFrame, k: int = 3) -> DataFrame:
    """Compute the first `k` principal components of the resampled voltage curves.

    Returns one row per component and point, or no rows if there are at most `k` distinct curves.
    """
    voltages = [
        _value_where(col("point_no") == n, "voltage") for n in range(POINTS_PER_CYCLE)
    ]
    curves = workspace.materialize(
        resample_cycles(samples)
        .groupBy(*CYCLE)
        .agg(array(*voltages).alias("curve"))
        .drop(*CYCLE)
    )
    components = pa.Table.from_pylist(
        _principal_components(curves, k), COMPONENT_SCHEMA
    )
    return samples.sparkSession.createDataFrame(components)


def _principal_components(curves: DataFrame, k: int) -> list[dict]:
    vectors = curves.select(array_to_vector("curve").alias("curve"))
    if len(vectors.take(k + 1)) <= k:
        return []
    model = PCA(k=k, inputCol="curve").fit(vectors)
    variance_ratios, loadings = model.explainedVariance.toArray(), model.pc.toArray()
    # Too few distinct curves give the last component zero variance, so only run distinct() then.
    if not variance_ratios[-1] > 1e-9 and len(curves.distinct().take(k + 1)) <= k:
        return []

    loadings = loadings * np.sign(loadings[np.abs(loadings).argmax(axis=0), range(k)])
    means = vectors.agg(Summarizer.mean(col("curve"))).first()[0]
    return [
        {
            "component": component + 1,
            "point_no": point,
            "mean_voltage": means[point],
            "explained_share": variance_ratios[component],
            "loading": loading,
        }
        for (point, component), loading in np.ndenumerate(loadings)
    ]


def _value_where(condition: Column, col_name: str) -> Column:
    """Build an aggregate that returns `col_name` from the single row matching `condition`."""
    return F.max(when(condition, col(col_name)))
