"""Exact quantiles of groups that are too large to sort or hold in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, struct, when

from fadeline.operators import scans


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    column: str,
    probabilities: Mapping[str, float],
    bin_width: float,
) -> DataFrame:
    """Compute the non-null count `n` and linearly interpolated quantiles of `column` per group.

    Values are pre-aggregated to counts before the shuffle, then ranked bin by bin. `bin_width`
    controls the parallelism within a group and does not affect the result.
    """
    # Wrap the grouping keys in a struct so that joins on them are null-safe.
    counts = (
        rows.filter(col(column).isNotNull())
        .groupBy(struct(*keys).alias("group"), column)
        .agg(count("*").alias("copies"))
    )
    n_rows = scans.total(col("copies"))
    binned = scans.in_blocks(counts, column, bin_width)
    ranked = scans.scan(
        binned, ["group"], column, running={"up_to": n_rows}, overall={"n": n_rows}
    )

    def get_value_at(rank: Column) -> Column:
        return F.min(when(col("up_to") > rank, col(column)))

    def interpolate_quantile(probability: float) -> Column:
        position = (col("n") - 1) * probability
        lower = get_value_at(floor(position))
        upper = get_value_at(ceil(position))
        return lower + (upper - lower) * (position - floor(position))

    return (
        ranked.groupBy("group", "n")
        .agg(
            *[interpolate_quantile(p).alias(name) for name, p in probabilities.items()]
        )
        .select("group.*", "n", *probabilities)
    )
