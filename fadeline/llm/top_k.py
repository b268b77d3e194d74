"""Exact top-k inner-product search with coarse-to-fine pruning on segment statistics.

Split two vectors into segments of `n` components with means `m` and standard deviations `s`. Their
squared distance is at least the sum of `n * ((m - m')**2 + (s - s')**2)`, and finer segments give
tighter bounds (Hwang et al., "A fast nearest neighbor search algorithm by nonlinear embedding").
Since `2 q.x = |q|**2 + |x|**2 - |q - x|**2`, a lower bound on the distance gives an upper bound on
the score, so a candidate is pruned as soon as any level shows it cannot exceed the k-th best score.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
)

from fadeline import workspace
from fadeline.llm import tables
from fadeline.llm.batches import get_lengths, concat_ranges, slice_by_size

_NO_SCORE = -np.iinfo(np.int64).max
_MAX_SQUARED_NORM = 2.0**62
_ROUNDING_TOLERANCE = 1e-9
_QUERY_BATCH_SIZE = 128
_CANDIDATE_BATCH_SIZE = 1024
_COMPONENT_BATCH_SIZE = 1 << 17


def quantize(vector: Column, scale: int) -> Column:
    """Map each component x to `floor(scale * x)`, or null if it is non-finite or overflows a long."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, quantize_component)


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    exclude_own_id: bool = True,
    block_components: int = 1 << 21,
    id_col: str = "vec_id",
    vector_col: str = "vector",
) -> DataFrame:
    """Return `query_id`, `rank`, candidate id and `score` for each query's top `k` candidates.

    Both inputs contain integer vectors. Ties are broken by the smaller id. If there are fewer than
    `k` candidates, all are returned. Shorter vectors are zero-padded. Rows are excluded if their
    id, vector or any component is null, or if their squared norm is at least 2 ** 62, where scores
    could overflow. Rows are deduplicated by id, keeping the lexicographically smallest vector.

    Each pair of query and candidate blocks is processed in a separate task. A block holds at most
    about `block_components` values. Nothing is broadcast.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries, query_blocks = _prepare_vectors(
        queries, id_col, vector_col, block_components
    )
    candidates, candidate_blocks = _prepare_vectors(
        candidates, id_col, vector_col, block_components
    )
    cores = queries.sparkSession.sparkContext.defaultParallelism
    query_blocks = max(query_blocks, math.ceil(cores / candidate_blocks))

    def assign_tiles(
        df: DataFrame, block_col: str, n_blocks: int, replica_col: str, n_replicas: int
    ) -> DataFrame:
        blocked = df.withColumn(block_col, pmod(F.hash("id"), lit(n_blocks)))
        return blocked.withColumn(
            replica_col, explode(sequence(lit(0), lit(n_replicas - 1)))
        )

    tiled_queries = assign_tiles(
        queries, "row", query_blocks, "column", candidate_blocks
    )
    tiled_candidates = assign_tiles(
        candidates, "column", candidate_blocks, "row", query_blocks
    )
    tiles = tiled_queries.withColumn("is_query", lit(True)).unionByName(
        tiled_candidates.withColumn("is_query", lit(False))
    )
    local_top_k = (
        workspace.repartition_by_keys(tiles, "row", "column")
        .groupBy("row", "column")
        .applyInArrow(
            lambda tile: _search_tile(tile, k, exclude_own_id),
            "query_id long, id long, score long",
        )
    )
    window = Window.partitionBy("query_id").orderBy(desc("score"), "id")
    ranked = local_top_k.withColumn("rank", row_number().over(window)).filter(
        col("rank") <= k
    )
    return ranked.select("query_id", "rank", col("id").alias(id_col), "score")


def segment_statistics(vectors: np.ndarray, size: int) -> np.ndarray:
    """Compute segment means and standard deviations, scaled so row distances are lower bounds.

    Each row preserves its vector's norm, so inner products between rows are upper bounds on the
    exact inner products.
    """
    padded = np.pad(vectors.astype(np.float64), ((0, 0), (0, -vectors.shape[1] % size)))
    segments = padded.reshape(len(vectors), -1, size)
    return np.hstack([segments.mean(axis=2), segments.std(axis=2)]) * math.sqrt(size)


@dataclass
class _VectorBlock:
    """A block of vectors and their segment statistics, ordered from coarsest to finest."""

    ids: np.ndarray
    exact: np.ndarray

    def __post_init__(self):
        sizes = [2]
        while sizes[0] * 4 < self.exact.shape[1]:
            sizes.insert(0, sizes[0] * 4)
        self.levels = [segment_statistics(self.exact, size) for size in sizes]
        self.norms = np.linalg.norm(self.levels[0], axis=1)


def _prepare_vectors(
    df: DataFrame, id_col: str, vector_col: str, block_components: int
):
    """Filter, deduplicate and materialize vectors, and return them with the required block count."""
    vectors = df.select(
        col(id_col).cast("long").alias("id"),
        col(vector_col).cast("array<long>").alias("v"),
    )
    squared_norm = aggregate("v", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    valid = vectors.filter(col("id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM))
    deduped = tables.store(valid.groupBy("id").agg(F.min("v").alias("v")))
    n_components = deduped.agg(count("*") * F.max(F.size("v") + 1)).first()[0] or 1
    return deduped, math.ceil(n_components / block_components)


def _search_tile(tile: pa.Table, k: int, exclude_own_id: bool) -> pa.Table:
    ids = tile["id"].to_numpy()
    is_query = tile["is_query"].to_numpy()
    matrix = _as_matrix(tile["v"].combine_chunks())
    order = np.argsort(ids)

    def iter_blocks(indices: np.ndarray, size: int):
        batches = (
            indices[start : start + size] for start in range(0, len(indices), size)
        )
        return (_VectorBlock(ids[batch], matrix[batch]) for batch in batches)

    accumulators = [
        _TopKAccumulator(queries, k)
        for queries in iter_blocks(order[is_query[order]], _QUERY_BATCH_SIZE)
    ]
    for candidates in iter_blocks(order[~is_query[order]], _CANDIDATE_BATCH_SIZE):
        for acc in accumulators:
            acc.challenge(candidates, exclude_own_id)
    results = np.hstack(
        [np.empty((3, 0), np.int64), *(acc.entries() for acc in accumulators)]
    )
    return pa.table(list(results), names=["query_id", "id", "score"])


def _as_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Zero-pad vectors into a matrix, using the narrowest dtype that keeps inner products exact."""
    sizes = get_lengths(vectors)
    values = vectors.flatten().to_numpy()
    width = max(1, int(sizes.max()))
    fits_float = width * int(np.abs(values).max(initial=0)) ** 2 < 2**24
    matrix = np.zeros((len(sizes), width), np.float32 if fits_float else np.int64)
    matrix[np.arange(width) < sizes[:, None]] = values
    return matrix


class _TopKAccumulator:
    """Running top-k candidates for a query block. Candidates must arrive in ascending id order."""

    def __init__(self, queries: _VectorBlock, k: int):
        self.queries = queries
        self.scores = np.full((len(queries.ids), k), _NO_SCORE)
        self.ids = np.zeros_like(self.scores)

    def challenge(self, candidates: _VectorBlock, exclude_own_id: bool) -> None:
        """Update each query's top k with the candidates that exceed its k-th best score."""
        queries = self.queries
        kth_scores = self.scores[:, -1]
        thresholds = (
            kth_scores
            + 1.0
            - _ROUNDING_TOLERANCE * queries.norms * candidates.norms.max()
        )
        active = (queries.ids[:, None] != candidates.ids) | (not exclude_own_id)
        columns = np.arange(len(candidates.ids))
        for query_stats, candidate_stats in zip(queries.levels, candidates.levels):
            active &= query_stats @ candidate_stats[columns].T >= thresholds[:, None]
            if not (column_mask := active.any(axis=0)).all():
                active = active[:, column_mask]
                columns = columns[column_mask]
        row, active_column = np.nonzero(active)
        column = columns[active_column]
        scores = np.empty(len(row), np.int64)
        for batch in slice_by_size(
            np.full(len(row), queries.exact.shape[1]), _COMPONENT_BATCH_SIZE
        ):
            pairs = queries.exact.take(row[batch], 0), candidates.exact.take(
                column[batch], 0
            )
            scores[batch] = np.einsum("ij,ij->i", *pairs)
        is_better = scores > kth_scores[row]
        self._admit(
            row[is_better], candidates.ids[column[is_better]], scores[is_better]
        )

    def entries(self) -> np.ndarray:
        """Return a (3, n) array of query ids, candidate ids and scores."""
        row, slot = np.nonzero(self.scores != _NO_SCORE)
        return np.array(
            [self.queries.ids[row], self.ids[row, slot], self.scores[row, slot]]
        )

    def _admit(self, row: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        k = self.scores.shape[1]
        counts = np.bincount(row, minlength=len(self.scores))
        pad_width = ((0, 0), (0, counts.max()))
        slot = concat_ranges(k, counts)
        all_scores = np.pad(self.scores, pad_width, constant_values=_NO_SCORE)
        all_ids = np.pad(self.ids, pad_width)
        all_scores[row, slot], all_ids[row, slot] = scores, ids
        top_indices = np.argsort(-all_scores, axis=1, kind="stable")[:, :k]
        self.scores = np.take_along_axis(all_scores, top_indices, axis=1)
        self.ids = np.take_along_axis(all_ids, top_indices, axis=1)
