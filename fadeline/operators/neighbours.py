"""Exact k-nearest-neighbour search for low-dimensional vectors, without a cross join.

A k-d tree partitions the space into regions with similar point counts. Searching a point's own
region gives an upper bound on its neighbour distances, and only regions within that radius are
then searched.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    pandas_udf,
    posexplode,
    row_number,
    sort_array,
    struct,
)

from fadeline import workspace

# Splits are chosen from a bounded sample. Sampling affects load balancing, never the result.
_MAX_REGIONS = 1 << 15
_SAMPLE_PER_REGION = 16

_DISTANCE_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class _Regions:
    """A k-d tree in heap order: node n splits on `axes[n]` at `cuts[n]` into 2n and 2n + 1."""

    depth: int
    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def balanced_on(cls, sample: np.ndarray, depth: int) -> "_Regions":
        axes = np.zeros(2**depth, int)
        cuts = np.zeros(2**depth)
        points_by_node = {1: sample}
        for node in range(1, 2**depth):
            points = points_by_node.pop(node)
            axes[node] = np.ptp(
                np.quantile(points, [0.1, 0.9], axis=0), axis=0
            ).argmax()
            lower, upper = np.array_split(points[points[:, axes[node]].argsort()], 2)
            cuts[node] = (lower[-1, axes[node]] + upper[0, axes[node]]) / 2
            points_by_node |= {2 * node: lower, 2 * node + 1: upper}
        return cls(depth, axes, cuts)

    def within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of point indices and the regions within each point's radius.

        A radius of 0 matches only the region that contains the point.
        """
        index = np.arange(len(points))
        node = np.ones(len(points), int)
        for _ in range(self.depth):
            split_offset = points[index, self.axes[node]] - self.cuts[node]
            lower = split_offset <= radii[index]
            upper = split_offset > -radii[index]
            index = np.concatenate([index[lower], index[upper]])
            node = np.concatenate([2 * node[lower], 2 * node[upper] + 1])
        return index, node


def nearest_neighbours(points: DataFrame, k: int, region_size: int = 256) -> DataFrame:
    """Find the `k` nearest other points for each row (`id`, `vector`) by Euclidean distance.

    Returns `id`, a 1-based `neighbour_no`, `neighbour_id` and `distance`. Ties are broken by
    lowest id.
    """
    # Duplicate vectors are queried once, and only their k + 1 lowest ids can be neighbours.
    points = workspace.materialize(points)
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("id"))
    ranked = points.withColumn("copy_no", duplicate_rank)
    references = workspace.materialize(ranked.where(col("copy_no") <= k + 1))

    distance_window = Window.partitionBy("vector").orderBy("distance", "neighbour_id")
    closest = (
        _find_candidates(references, _plan_regions(references, region_size), k + 1)
        .withColumn("place", row_number().over(distance_window))
        .where(col("place") <= k + 1)
        .groupBy("vector")
        .agg(
            sort_array(collect_list(struct("distance", "neighbour_id"))).alias(
                "closest"
            )
        )
    )
    neighbours = F.slice(
        F.filter("closest", lambda x: x["neighbour_id"] != col("id")), 1, k
    )
    return (
        points.join(closest, "vector")
        .select("id", posexplode(neighbours).alias("place", "site"))
        .selectExpr(
            "id", "place + 1 AS neighbour_no", "site.neighbour_id", "site.distance"
        )
    )


def _plan_regions(points: DataFrame, region_size: int) -> _Regions:
    n_points = max(points.count(), 1)
    n_regions = min(n_points / region_size, _MAX_REGIONS)
    fraction = min(1.0, n_regions * _SAMPLE_PER_REGION / n_points)
    sample = np.array(
        [row.vector for row in points.select("vector").sample(fraction, 0).collect()]
    )
    depth = math.floor(math.log2(max(1, min(2 * n_regions, len(sample)))))
    return _Regions.balanced_on(sample, depth)


def _find_candidates(points: DataFrame, regions: _Regions, k: int) -> DataFrame:
    """Find each distinct vector's `k` nearest points in every region within its search radius."""

    @pandas_udf("bigint")
    def assign_region(vectors: pd.Series) -> pd.Series:
        index, region = regions.within(np.stack(vectors), np.zeros(len(vectors)))
        return pd.Series(region[index.argsort()])

    def route_queries(reference_pdf: pd.DataFrame) -> pd.DataFrame:
        references = np.stack(reference_pdf["vector"])
        queries = references[reference_pdf["copy_no"] == 1]
        radii = np.full(len(queries), np.inf)
        if len(references) >= k:
            # Add a tolerance so floating-point error cannot exclude a point at exactly this radius.
            radii = _find_nearest(queries, references, k)[1][:, -1] * (1 + 1e-9)
        index, region = regions.within(queries, radii)
        return pd.DataFrame({"region": region, "vector": list(queries[index])})

    def search_region(
        query_pdf: pd.DataFrame, reference_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        if query_pdf.empty or reference_pdf.empty:
            return pd.DataFrame()
        reference_pdf = reference_pdf.sort_values("id")
        queries = np.stack(query_pdf["vector"])
        index, distances = _find_nearest(queries, np.stack(reference_pdf["vector"]), k)
        return pd.DataFrame(
            {
                "vector": list(queries.repeat(index.shape[1], axis=0)),
                "neighbour_id": reference_pdf["id"].to_numpy()[index.ravel()],
                "distance": distances.ravel(),
            }
        )

    def group_by_region(rows: DataFrame) -> GroupedData:
        return workspace.repartition_by_keys(rows, "region").groupBy("region")

    grouped_points = group_by_region(
        points.withColumn("region", assign_region("vector"))
    )
    query_df = grouped_points.applyInPandas(
        route_queries, "region bigint, vector array<double>"
    )
    schema = "vector array<double>, neighbour_id bigint, distance double"
    return (
        group_by_region(query_df)
        .cogroup(grouped_points)
        .applyInPandas(search_region, schema)
    )


def _find_nearest(
    queries: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each query's `k` nearest points.

    Ties are broken by lowest index.
    """
    indices, distances = [], []
    n_chunks = math.ceil(len(queries) * len(points) / _DISTANCE_BATCH_SIZE)
    for chunk in np.array_split(queries, n_chunks):
        distance_matrix = np.linalg.norm(chunk[:, None] - points, axis=2)
        indices.append(distance_matrix.argsort(axis=1, kind="stable")[:, :k])
        distances.append(np.take_along_axis(distance_matrix, indices[-1], axis=1))
    return np.concatenate(indices), np.concatenate(distances)
