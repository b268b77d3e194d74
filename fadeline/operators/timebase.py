"""Rules that convert the recorded `time` to elapsed seconds starting at zero."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, greatest, lag, last, lit, when
from pyspark.sql.types import NumericType

from fadeline.functions.clocks import seconds_between
from fadeline.operators.windows import cycle_window, preceding_frame, running_frame


def time_step(window: WindowSpec, time_col: str = "time") -> Column:
    """Return the signed seconds since the window's previous row, or null if either time is null."""
    return col(time_col) - lag(time_col).over(window)


def since_cycle_start(
    samples: DataFrame, cell: Sequence[str], skip_missing: bool = False
) -> DataFrame:
    """Convert `time` (seconds or timestamps) to seconds elapsed since the cycle's first row.

    The first row may not have the earliest time, so a backward jump can produce negative values.
    If its time is null, the result is null for the whole cycle. Set `skip_missing` to measure from
    the first non-null time instead.
    """
    first_time = first("time", ignorenulls=skip_missing)
    return _rebase_time(samples, first_time.over(running_frame(cycle_window(cell))))


def since_record_start(samples: DataFrame, cell: Sequence[str]) -> DataFrame:
    """Convert `time` to seconds elapsed since `started`, the start of the sample's nested record.

    A record is a cycle or an operation. Its start time is already a column, so no window is needed.
    """
    return _rebase_time(samples, col("started"))


def never_falling(samples: DataFrame, cell: Sequence[str]) -> DataFrame:
    """Make `time` monotonic per cycle, treating resets and backward jumps as zero elapsed time."""
    window, time = cycle_window(cell), col("time")
    previous_time = last(time, ignorenulls=True).over(preceding_frame(window))
    return (
        samples.withColumn("advance", greatest(time - previous_time, lit(0.0)))
        .withColumn(
            "time", when(time.isNotNull(), F.sum("advance").over(running_frame(window)))
        )
        .drop("advance")
    )


def _rebase_time(samples: DataFrame, start: Column) -> DataFrame:
    time = col("time")
    is_numeric = isinstance(samples.schema["time"].dataType, NumericType)
    return samples.withColumn(
        "time", time - start if is_numeric else seconds_between(start, time)
    )
