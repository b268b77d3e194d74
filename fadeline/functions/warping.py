"""Dynamic time warping between two array columns."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Process pairs in groups of about this many points so that each group fits in the CPU cache.
_POINTS_PER_GROUP = 32_768


def dtw_distance(left: Column, right: Column) -> Column:
    """Return the DTW distance between two non-empty arrays, using absolute difference as cost."""
    return arrow_udf(_compute_dtw_distances, "double")(left, right)


def _compute_dtw_distances(left: pa.Array, right: pa.Array) -> pa.Array:
    max_lengths = np.maximum(
        left.value_lengths().to_numpy(), right.value_lengths().to_numpy()
    )
    pending = np.argsort(-max_lengths, kind="stable")
    distances = np.empty(len(left))
    while pending.size:
        group, pending = np.split(
            pending, [max(1, _POINTS_PER_GROUP // max_lengths[pending[0]])]
        )
        distances[group] = _compute_dtw_batch(left.take(group), right.take(group))
    return pa.array(distances)


def _compute_dtw_batch(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Compute DTW for a batch of pairs, keeping only two anti-diagonals of each cost matrix."""
    (a, a_lengths), (b, b_lengths) = _pad_curves(left), _pad_curves(right)
    distances = np.empty(len(left))
    final_diagonal = a_lengths + b_lengths - 2

    # Row i + 1 holds the minimum cost of a path ending at point i of `a`; row 0 is the boundary.
    prev2_costs, prev_costs = np.full((2, len(a) + 1, len(left)), np.inf)
    prev2_costs[0] = 0
    for diagonal in range(final_diagonal.max() + 1):
        low = max(0, diagonal - len(b) + 1)
        high = min(len(a), diagonal + 1)
        cost = np.abs(a[low:high] - b[diagonal - high + 1 : diagonal - low + 1][::-1])
        cost += np.minimum(
            prev2_costs[low:high],
            np.minimum(prev_costs[low:high], prev_costs[low + 1 : high + 1]),
        )
        prev2_costs[low] = np.inf
        prev2_costs[low + 1 : high + 1] = cost
        prev2_costs, prev_costs = prev_costs, prev2_costs
        finished = np.flatnonzero(final_diagonal == diagonal)
        distances[finished] = prev_costs[a_lengths[finished], finished]
    return distances


def _pad_curves(curves: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-padded matrix with one column per curve, and the curve lengths."""
    lengths = curves.value_lengths().to_numpy()
    matrix = np.zeros((lengths.max(), len(lengths)))
    matrix.T[np.arange(lengths.max()) < lengths[:, None]] = curves.flatten().to_numpy()
    return matrix, lengths
