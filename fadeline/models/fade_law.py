"""Fit `capacity = initial_ah - loss_ah * (cycle_number / last_cycle) ** exponent` to every cell.

For a fixed exponent this is a linear regression, which needs only the means, the variance of the
power term and its covariance with capacity. These moments are smooth enough in log(exponent) that
interpolation at 40 Chebyshev nodes is accurate to machine precision. Spark aggregates them in one
pass and the exponent search runs on the aggregates, so a cell's cycles are never collected.
"""

import numpy as np
import pyarrow as pa
from numpy.polynomial import chebyshev
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    covar_pop,
    explode,
    lit,
    sqrt,
    var_pop,
)

from fadeline import workspace
from fadeline.functions import vectors
from fadeline.operators import scans
from fadeline.operators.lookups import look_up
from fadeline.schema import CELL, CYCLE, to_ddl

LOWEST_EXPONENT, HIGHEST_EXPONENT = 0.25, 6.0

# Positions in the Chebyshev domain [-1, 1] map to the exponent range on a log scale.
_NODES = chebyshev.chebpts1(40)
_GRID = np.linspace(-1, 1, 257)
_BISECTIONS = 45

_PARAMETERS = ("initial_ah", "loss_ah", "exponent")


def fit_fade_law(smoothed: DataFrame, min_points: int = 8) -> DataFrame:
    """Fit the fade law per cell by least squares, excluding outliers and cycle numbers below 1."""
    cycle = col("cycle_number")
    valid_cycles = smoothed.filter(~col("outlier") & (cycle >= 1)).select(
        *CYCLE, "capacity"
    )
    cell_aggs = {"n_points": scans.total(lit(1)), "last_cycle": scans.largest(cycle)}
    points = workspace.materialize(
        scans.scan_cell_cycles(workspace.materialize(valid_cycles), overall=cell_aggs)
        .filter(col("n_points") >= min_points)
        .withColumn("age", cycle / col("last_cycle"))
    )

    fitted_capacity = col("initial_ah") - col("loss_ah") * F.pow("age", "exponent")
    return (
        look_up(points, _fit_power_laws(points))
        .groupBy(*CELL, *cell_aggs, *_PARAMETERS)
        .agg(sqrt(avg((col("capacity") - fitted_capacity) ** 2)).alias("rmse"))
    )


def _fit_power_laws(points: DataFrame) -> DataFrame:
    moments = {
        "mean_capacity": avg("capacity"),
        "mean_power": avg("power"),
        "variance": var_pop("power"),
        "covariance": covar_pop("power", "capacity"),
    }
    solve_udf = arrow_udf(
        _solve_parameters, to_ddl(dict.fromkeys(_PARAMETERS, "double"))
    )
    with_blocks = scans.in_blocks(points, "cycle_number", scans.CYCLES_PER_BLOCK)
    return (
        workspace.repartition_by_keys(with_blocks, *CELL, scans.BLOCK)
        .withColumn("node", explode(lit(_exponent_at(_NODES))))
        .withColumn("power", F.pow("age", "node"))
        .groupBy(*CELL, "node")
        .agg(*[moment.alias(name) for name, moment in moments.items()])
        .groupBy(*CELL)
        .agg(vectors.collect_ordered("node", *moments).alias("at_nodes"))
        .withColumn("law", solve_udf(*[f"at_nodes.{name}" for name in moments]))
        .select(*CELL, "law.*")
    )


def _exponent_at(position: np.ndarray) -> np.ndarray:
    return LOWEST_EXPONENT * (HIGHEST_EXPONENT / LOWEST_EXPONENT) ** (
        (position + 1) / 2
    )


def _solve_parameters(
    capacity: pa.Array, power: pa.Array, var: pa.Array, cov: pa.Array
) -> pa.Array:
    """Solve for the best-fit parameters of a batch of cells from their moments at the nodes."""
    series = [_chebyshev_coefficients(moment) for moment in (capacity, power, var, cov)]
    best_position = _best_position(*series[2:])
    mean_capacity, mean_power, variance, covariance = _evaluate_series(
        best_position, series
    )
    loss_ah = -covariance / variance
    parameters = (
        mean_capacity + loss_ah * mean_power,
        loss_ah,
        _exponent_at(best_position),
    )
    return pa.StructArray.from_arrays(parameters, _PARAMETERS)


def _best_position(variance: np.ndarray, covariance: np.ndarray) -> np.ndarray:
    """Maximise explained variance (covariance ** 2 / variance) by grid search, then bisection."""
    explained_var = chebyshev.chebval(_GRID, covariance) ** 2 / chebyshev.chebval(
        _GRID, variance
    )
    best_idx = explained_var.argmax(axis=1)
    low = _GRID[np.maximum(best_idx - 1, 0)]
    high = _GRID[np.minimum(best_idx + 1, len(_GRID) - 1)]

    # Bisect on the derivative's sign: near the maximum the objective is flat within rounding error.
    series = [
        variance,
        covariance,
        chebyshev.chebder(variance),
        chebyshev.chebder(covariance),
    ]
    for _ in range(_BISECTIONS):
        mid = (low + high) / 2
        var, cov, d_var, d_cov = _evaluate_series(mid, series)
        is_increasing = cov * (2 * d_cov * var - cov * d_var) > 0
        low = np.where(is_increasing, mid, low)
        high = np.where(is_increasing, high, mid)
    return low


def _evaluate_series(
    positions: np.ndarray, series: list[np.ndarray]
) -> list[np.ndarray]:
    return [
        chebyshev.chebval(positions, coefficients, tensor=False)
        for coefficients in series
    ]


def _chebyshev_coefficients(values_at_nodes: pa.Array) -> np.ndarray:
    """Return the Chebyshev interpolation coefficients, with one column per cell."""
    values = values_at_nodes.flatten().to_numpy().reshape(-1, len(_NODES))
    return np.linalg.solve(chebyshev.chebvander(_NODES, len(_NODES) - 1), values.T)
