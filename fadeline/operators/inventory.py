"""Per-cell summary statistics for a table of unified samples."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

# A per-cycle aggregate expression and the function that merges its results across cycles.
Rollup = tuple[Column, Callable[[str], Column]]


def summarize_cells(
    samples: DataFrame,
    cell: Sequence[str],
    extra_rollups: Mapping[str, Rollup] | None = None,
) -> DataFrame:
    """Aggregate samples to one row per cell.

    Returns `n_samples`, `n_cycles`, `first_cycle`, `last_cycle` and any `extra_rollups`. Samples
    are pre-aggregated by cycle, so counting distinct cycles does not shuffle the raw samples.
    """
    rollups = {"n_samples": (count("*"), F.sum), **(extra_rollups or {})}
    cycles = samples.groupBy(*cell, "cycle_number").agg(
        *[aggregate.alias(name) for name, (aggregate, _) in rollups.items()]
    )
    return cycles.groupBy(*cell).agg(
        *[combine(name).alias(name) for name, (_, combine) in rollups.items()],
        count("*").alias("n_cycles"),
        F.min("cycle_number").alias("first_cycle"),
        F.max("cycle_number").alias("last_cycle"),
    )
