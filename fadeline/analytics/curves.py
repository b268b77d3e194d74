"""Per-cycle and cell lifetime curves for plotting and comparison."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    min_by,
    sequence,
    size,
    struct,
    try_divide,
    var_pop,
    when,
)

from fadeline import workspace
from fadeline.functions import vectors
from fadeline.functions.numbers import all_not_null
from fadeline.functions.warping import dtw_distance
from fadeline.operators import scans, timebase
from fadeline.operators.stages import IDLE_CURRENT_A
from fadeline.operators.windows import cycle_window, unbounded_frame
from fadeline.schema import CELL, CYCLE, DISCHARGE

VOLTAGE_LEVELS_MV = range(2000, 4201, 50)
POINTS_PER_CYCLE = 32


def filter_discharge_samples(samples: DataFrame) -> DataFrame:
    """Return the samples in the discharge stage."""
    return samples.filter(col("charge_stage") == DISCHARGE)


def capacity_fade(
    samples: DataFrame,
    cell_keys: Sequence[str] = CELL,
    extra: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute the discharge capacity of each cycle with a discharge. Supports streaming input.

    `extra` maps output column names to additional aggregates over the same discharge samples.
    """
    aggregates = {**(extra or {}), "capacity": F.max("capacity")}
    cycles = filter_discharge_samples(samples).groupBy(*cell_keys, "cycle_number")
    return cycles.agg(
        *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    )


def cycle_curve(
    samples: DataFrame, cycle_number: int, cell_keys: Sequence[str] = CELL
) -> DataFrame:
    """Return time, voltage and current for the given cycle of every cell that has it."""
    cycle_samples = samples.filter(col("cycle_number") == cycle_number)
    return cycle_samples.select(*cell_keys, "sample_idx", "time", "voltage", "current")


def cells_lacking_cycle(
    samples: DataFrame, cycle_number: int, cell_keys: Sequence[str] = CELL
) -> DataFrame:
    """Find the cells for which `cycle_curve` returns no rows."""
    has_cycle = bool_or(col("cycle_number") == cycle_number)
    return (
        samples.groupBy(*cell_keys)
        .agg(has_cycle.alias("found"))
        .filter(~col("found"))
        .drop("found")
    )


def filter_discharge_points(samples: DataFrame) -> DataFrame:
    """Return complete readings under load, excluding rests some datasets label as discharge."""
    under_load = filter_discharge_samples(samples).filter(
        col("current") < -IDLE_CURRENT_A
    )
    return under_load.filter(all_not_null("voltage", "capacity"))


def discharge_curves(samples: DataFrame) -> DataFrame:
    """Collect each cycle's discharge points into ordered arrays."""
    points = vectors.collect_ordered("sample_idx", "voltage", "capacity")
    return (
        filter_discharge_points(samples)
        .groupBy(*CYCLE)
        .agg(points.alias("points"))
        .select(
            *CYCLE,
            size("points").alias("n_points"),
            col("points.voltage").alias("voltages"),
            col("points.capacity").alias("capacities"),
        )
    )


def compute_capacity_at_voltages(
    samples: DataFrame, levels_mv: range = VOLTAGE_LEVELS_MV
) -> DataFrame:
    """Interpolate the capacity at each discharge's first downward crossing of each voltage level.

    A task holds all crossings for its cycles, so samples are counted first to size the partitions.
    """
    lag_cols = {
        f"{name}_before": lag(name).over(cycle_window(CELL))
        for name in ("voltage", "capacity")
    }
    high = col("voltage_before")
    low = col("voltage")

    def floor_to_level(voltage: Column) -> Column:
        steps = (voltage * 1000 - levels_mv.start) / levels_mv.step
        index = least(greatest(steps, lit(0)), lit(len(levels_mv) - 1)).cast("int")
        return index * levels_mv.step + levels_mv.start

    # Generate only the levels near each voltage drop; the exact filter is applied later, in volts.
    max_level = least(floor_to_level(high) + levels_mv.step, lit(levels_mv[-1]))
    candidate_levels = sequence(floor_to_level(low), max_level, lit(levels_mv.step))
    level_v = col("level_mv") / 1000
    fraction = (high - level_v) / (high - low)
    crossing_capacity = _interpolate(col("capacity_before"), col("capacity"), fraction)
    return (
        filter_discharge_points(samples)
        .repartition(workspace.compute_num_partitions(samples), *CYCLE)
        .withColumns(lag_cols)
        .filter(high > low)
        .withColumn("level_mv", explode(candidate_levels))
        .filter((high > level_v) & (low <= level_v))
        .groupBy(*CYCLE, "level_mv")
        .agg(min_by(crossing_capacity, "sample_idx").alias("capacity"))
    )


def incremental_capacity(
    samples: DataFrame, levels_mv: range = VOLTAGE_LEVELS_MV
) -> DataFrame:
    """Resample each discharge to a common voltage grid and add dQ/dV to the next higher level."""
    desc_window = Window.partitionBy(*CYCLE).orderBy(desc("level_mv"))
    is_adjacent = lag("level_mv").over(desc_window) == col("level_mv") + levels_mv.step
    capacity_delta = col("capacity") - lag("capacity").over(desc_window)
    slope = when(is_adjacent, capacity_delta / (levels_mv.step / 1000))
    return compute_capacity_at_voltages(samples, levels_mv).withColumn("dq_dv", slope)


def discharge_curve_shift(
    samples: DataFrame, early_cycle: int = 2, late_cycle: int = 10
) -> DataFrame:
    """Summarize the capacity shift at equal voltage between two cycles, a predictor of lifetime."""
    cycle = col("cycle_number")

    def get_cycle_capacity(cycle_number: int) -> Column:
        return F.max(when(cycle == cycle_number, col("capacity")))

    return (
        compute_capacity_at_voltages(
            samples.filter(cycle.isin(early_cycle, late_cycle))
        )
        .groupBy(*CELL, "level_mv")
        .agg(
            (get_cycle_capacity(late_cycle) - get_cycle_capacity(early_cycle)).alias(
                "shift"
            )
        )
        .groupBy(*CELL)
        .agg(
            count("shift").alias("n_levels"),
            F.min("shift").alias("min_shift"),
            avg("shift").alias("mean_shift"),
            var_pop("shift").alias("shift_variance"),
        )
        .filter(col("n_levels") >= 2)
    )


def resample_cycles(samples: DataFrame, n_points: int = POINTS_PER_CYCLE) -> DataFrame:
    """Interpolate each cycle's voltage and current at `n_points` evenly spaced times.

    Each pair of consecutive readings emits the grid points between them, so a full cycle is never
    held in memory. Readings with the same time are deduplicated, keeping the last.
    """
    window = cycle_window(CELL)
    time = col("time")
    max_point_no = n_points - 1
    signals = ("time", "voltage", "current")
    intervals = (
        timebase.never_falling(samples, CELL)
        .filter(all_not_null(*signals))
        .withColumn("superseded", lead(time).over(window).eqNullSafe(time))
        .filter(~col("superseded"))
        .withColumns(
            {
                **{f"{name}_next": lead(name).over(window) for name in signals},
                "start": F.min(time).over(unbounded_frame(window)),
                "end": F.max(time).over(unbounded_frame(window)),
            }
        )
    )
    start = col("start")
    end = col("end")
    time_next = col("time_next")

    def ceil_to_grid_index(sample_time: Column) -> Column:
        return ceil(try_divide(sample_time - start, end - start) * max_point_no).cast(
            "int"
        )

    first = ceil_to_grid_index(time)
    last = when(time_next == end, max_point_no).otherwise(
        ceil_to_grid_index(time_next) - 1
    )
    grid_time = _interpolate(start, end, col("point_no") / max_point_no)
    fraction = (grid_time - time) / (time_next - time)
    points = intervals.withColumn(
        "point_no", explode(when(first <= last, sequence(first, last)))
    )
    return points.select(
        *CYCLE,
        "point_no",
        grid_time.alias("time"),
        _interpolate(col("voltage"), col("voltage_next"), fraction).alias("voltage"),
        _interpolate(col("current"), col("current_next"), fraction).alias("current"),
    )


def plot_envelope(
    samples: DataFrame, n_buckets: int = 200, block_size: int = scans.SAMPLES_PER_BLOCK
) -> DataFrame:
    """Downsample each cell's history into equal-count buckets, keeping min and max values."""
    row_count = scans.total(lit(1))
    blocked = scans.in_blocks(samples, "sample_idx", block_size)
    ranked = scans.scan(
        blocked,
        CELL,
        "sample_idx",
        running={"rank": row_count},
        overall={"n": row_count},
    )
    bucket = expr(f"int((rank - 1) * {n_buckets:d} div n)")
    return ranked.groupBy(*CELL, bucket.alias("bucket")).agg(
        count("*").alias("n_samples"),
        F.min("sample_idx").alias("first_idx"),
        F.min("cycle_number").alias("first_cycle"),
        F.max("cycle_number").alias("last_cycle"),
        F.min("voltage").alias("min_voltage"),
        F.max("voltage").alias("max_voltage"),
        F.min("current").alias("min_current"),
        F.max("current").alias("max_current"),
    )


def compute_curve_dtw_distance(samples: DataFrame) -> DataFrame:
    """Compute each discharge voltage curve's dynamic time warping distance to the cell's first."""
    curves = discharge_curves(samples).select(*CYCLE, "voltages")
    reference = {"first": scans.earliest(struct("cycle_number", "voltages"))}
    return workspace.repartition_by_keys(
        scans.scan_cell_cycles(curves, overall=reference), *CYCLE
    ).select(
        *CYCLE,
        col("first.cycle_number").alias("reference_cycle"),
        dtw_distance(col("voltages"), col("first.voltages")).alias("distance"),
    )


def _interpolate(start: Column, end: Column, fraction: Column) -> Column:
    return (
        when(fraction >= 1, end)
        .when(fraction <= 0, start)
        .otherwise(start + (end - start) * fraction)
    )
