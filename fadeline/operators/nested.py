"""Flatten nested records (a cycle or an operation with its readings) to one row per sample.

Each record is a row with these columns:

    readings     the samples, as an array of structs
    first_time   the time of the first sample
    longest      the sample count, or the maximum vector length if the lengths differ
    usable       whether the record should be converted
    fault        the validation error, for layouts that can contain invalid records
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    arrays_zip,
    expr,
    get,
    greatest,
    least,
    posexplode_outer,
    when,
    zeroifnull,
)

from fadeline.functions import vectors
from fadeline.operators.windows import preceding_frame

RAGGED = "ragged"


def with_vector_lengths(records: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add the `shortest` and `longest` vector lengths, and set `fault` if they differ."""
    lengths = [vectors.length(name) for name in names]
    shortest = least(*lengths)
    longest = greatest(*lengths)
    return records.withColumns(
        {
            "shortest": shortest,
            "longest": longest,
            "fault": when(shortest != longest, RAGGED),
        }
    )


def with_zipped_readings(records: DataFrame, names: Sequence[str]) -> DataFrame:
    """Zip parallel vectors into `readings` and add `first_time`. `names[0]` is the time vector."""
    return records.withColumns(
        {"readings": arrays_zip(*names), "first_time": get(names[0], 0)}
    )


def file_window(*order_cols: str) -> WindowSpec:
    """Return a window partitioned by file. Each file is read as one row, so it fits in one task."""
    return Window.partitionBy("file_id").orderBy(*order_cols)


def with_first_sample_idx(records: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add `first_idx`, the number of samples in the file's preceding usable records."""
    offset = expr("sum(if(usable, longest, 0))").over(
        preceding_frame(file_window(*order_cols))
    )
    return records.withColumn("first_idx", zeroifnull(offset))


def explode_samples(records: DataFrame, inherited: Sequence[str]) -> DataFrame:
    """Explode usable records to one row per reading, with `sample_idx` starting at `first_idx`."""
    # Use an outer explode: an inner one makes Spark zip the vectors again to check for emptiness.
    elements = posexplode_outer("readings").alias("offset", "reading")
    return (
        records.filter("usable AND longest > 0")
        .select("*", elements)
        .selectExpr(
            *inherited, "first_time", "first_idx + offset AS sample_idx", "reading.*"
        )
    )
