"""Outlier and knee point detection for capacity fade curves."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    min_by,
    sort_array,
    struct,
    try_divide,
    when,
)

from fadeline import workspace
from fadeline.analytics.curves import capacity_fade
from fadeline.functions import vectors
from fadeline.functions.numbers import all_not_null
from fadeline.operators import scans
from fadeline.schema import CELL, CYCLE

# Heights above the chord are treated as equal within this tolerance, in Ah.
FLAT_TOLERANCE_AH = 1e-9


def smooth_capacity(
    samples: DataFrame, radius: int = 3, tolerance: float = 0.05
) -> DataFrame:
    """Smooth each capacity curve with a rolling median and flag deviating cycles as outliers."""
    fade = capacity_fade(samples.filter(all_not_null("capacity")))
    smoothed = col("smoothed")
    return (
        scans.with_neighbours(
            fade, CELL, "cycle_number", scans.CYCLES_PER_BLOCK, radius, radius
        )
        .withColumn("nearby", sort_array("neighbours.capacity"))
        .select(
            *CYCLE, "capacity", vectors.sorted_median(col("nearby")).alias("smoothed")
        )
        .withColumn(
            "outlier", F.abs(col("capacity") - smoothed) > tolerance * F.abs(smoothed)
        )
    )


def fade_knee(smoothed: DataFrame, min_points: int = 10) -> DataFrame:
    """Find each smoothed curve's knee: the point highest above the chord joining its endpoints.

    The knee columns are null for a curve that never rises above the chord.
    """
    cycle = col("cycle_number")
    height = col("height")
    point = struct(cycle.cast("double").alias("x"), col("smoothed").alias("y"))
    endpoints = {"first": scans.earliest(point), "last": scans.latest(point)}
    fraction = try_divide(cycle - col("first.x"), col("last.x") - col("first.x"))
    chord = col("first.y") + (col("last.y") - col("first.y")) * fraction
    points = workspace.materialize(smoothed.select(*CYCLE, "smoothed"))
    heights = scans.scan_cell_cycles(points, overall=endpoints).withColumn(
        "height", col("smoothed") - chord
    )

    max_height = col("greatest")
    knee = when(
        (max_height > FLAT_TOLERANCE_AH) & (max_height - height <= FLAT_TOLERANCE_AH),
        cycle,
    )
    return (
        scans.scan_cell_cycles(heights, overall={"greatest": scans.largest(height)})
        .groupBy(*CELL)
        .agg(
            count("*").alias("n_points"),
            F.min(knee).alias("knee_cycle"),
            min_by("smoothed", knee).alias("knee_capacity"),
            min_by(height, knee).alias("knee_height"),
        )
        .filter(col("n_points") >= min_points)
    )
