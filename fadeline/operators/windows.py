"""Window definitions over the samples of one cycle."""

from collections.abc import Sequence

from pyspark.sql import Window, WindowSpec


def cycle_window(cell: Sequence[str], *extra_keys: str) -> WindowSpec:
    """Return a window partitioned by cell, cycle and any `extra_keys`, ordered by `sample_idx`."""
    return Window.partitionBy(*cell, "cycle_number", *extra_keys).orderBy("sample_idx")


def running_frame(window: WindowSpec) -> WindowSpec:
    """Set the frame to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Set the frame to all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Set the frame to the entire partition.

    Keeping the ordering lets Spark evaluate it in the same pass as the other ordered frames.
    """
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
