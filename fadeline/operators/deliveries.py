"""Split a backlog into batches for sequential processing.

Boundaries are collected as strings so that the session and Python time zones cannot shift them.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx


def split_by_arrival(
    df: DataFrame, arrival_col: str, n_batches: int
) -> list[DataFrame]:
    """Split `df` into `n_batches` batches of similar size, ascending by non-null `arrival_col`.

    Every row belongs to exactly one batch, and rows with the same arrival value share a batch.
    Batches are plain range filters, so predicate pushdown can skip Parquet row groups.
    """
    if n_batches < 2:
        return [df]
    probabilities = [i / n_batches for i in range(1, n_batches)]
    quantiles = percentile_approx(arrival_col, probabilities, 50 * n_batches)
    split_points = df.agg(quantiles.cast("array<string>")).first()[0]
    if not split_points:
        return [df]
    arrival = col(arrival_col)
    data_type = df.schema[arrival_col].dataType
    bounds = [lit(point).cast(data_type) for point in split_points]
    lower_filters = [lit(True), *(arrival > bound for bound in bounds)]
    upper_filters = [*(arrival <= bound for bound in bounds), lit(True)]
    return [
        df.filter(lower & upper) for lower, upper in zip(lower_filters, upper_filters)
    ]
