"""Jobs that compute per-cycle curves and features."""

from pyspark.sql import DataFrame, SparkSession

from fadeline.analytics import curves, features
from fadeline.sinks.reports import write_table
from fadeline.sources.tables import Tables
from fadeline.workspace import resolve_output_dir


def cycle_curve(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cycle_number: int = 10,
) -> DataFrame:
    """Return voltage and current over time for the given cycle of every cell.

    Cells missing that cycle are reported in `<output>/cells_lacking_cycle`.
    """
    samples = Tables(spark, data_dir).samples()
    report_path = f"{resolve_output_dir(spark, output)}/cells_lacking_cycle"
    write_table(curves.cells_lacking_cycle(samples, cycle_number), report_path)
    return curves.cycle_curve(samples, cycle_number)


def plot_envelope(
    spark: SparkSession, data_dir: str, n_buckets: int = 200
) -> DataFrame:
    """Downsample each cell's full history into buckets for plotting, preserving peaks.

    Buckets have equal sample counts. Each reports its cycle range and the minimum and maximum
    voltage and current.
    """
    return curves.plot_envelope(Tables(spark, data_dir).samples(), n_buckets)


def discharge_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect every cycle's discharge curve into ordered arrays.

    Voltages and capacities are parallel arrays of the complete readings under load.
    """
    return curves.discharge_curves(Tables(spark, data_dir).samples())


def incremental_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every discharge onto a common voltage grid and compute dQ/dV.

    Returns each cycle's capacity and dQ/dV at the first downward crossing of every 50 mV level from
    2.0 to 4.2 V. The dQ/dV peaks shift and shrink as a cell ages.
    """
    return curves.incremental_capacity(Tables(spark, data_dir).samples())


def resample_cycles(
    spark: SparkSession, data_dir: str, n_points: int = curves.POINTS_PER_CYCLE
) -> DataFrame:
    """Resample cycles logged at different rates to evenly spaced time points.

    Voltage and current are interpolated over the cycle's continuous elapsed time, so that every
    cycle becomes a fixed-length vector.
    """
    return curves.resample_cycles(Tables(spark, data_dir).samples(), n_points)


def discharge_curve_shift(
    spark: SparkSession, data_dir: str, early: int = 2, late: int = 10
) -> DataFrame:
    """Measure the shift in each cell's discharge curve between two early cycles.

    Returns the minimum, mean and variance of the capacity difference at equal voltage. The variance
    predicts a short cycle life well before capacity fade is visible.
    """
    return curves.discharge_curve_shift(Tables(spark, data_dir).samples(), early, late)


def curve_warping_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance between each discharge voltage curve and the cell's first curve.

    Dynamic time warping (DTW) makes the distance insensitive to discharge duration.
    """
    return curves.compute_curve_dtw_distance(Tables(spark, data_dir).samples())


def stage_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every cycle into contiguous charge, rest and discharge segments.

    Returns each segment's stage, extent, duration, first and last voltage, and capacity. A stage
    that recurs later in the cycle starts a new segment.
    """
    return features.stage_segments(Tables(spark, data_dir).samples())


def cycle_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the per-cycle feature table in `<output>/cycle_summary`.

    It contains the charge and discharge capacities and their ratio, the time spent charging,
    discharging and resting, and the voltage and temperature ranges.
    """
    summary = features.cycle_summary(Tables(spark, data_dir).samples())
    return write_table(summary, f"{resolve_output_dir(spark, output)}/cycle_summary")


def cycle_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the charge and discharge energy of each cycle, and each cell's throughput.

    Time steps that are negative or span an interruption contribute no energy.
    """
    return features.compute_cycle_energy(Tables(spark, data_dir).samples())


def charge_phase_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each charge into its constant-current and constant-voltage phases.

    Returns each phase's duration and charge. The constant-voltage share grows with resistance.
    """
    return features.split_charge_phases(Tables(spark, data_dir).samples())


def relaxation_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute voltage relaxation statistics for the rest period after each charge.

    The maximum, mean, drop, variance and skewness allow capacity estimation without a discharge.
    """
    return features.compute_relaxation_stats(Tables(spark, data_dir).samples())


def step_resistance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate internal resistance at the start of each discharge and track its growth.

    Resistance is the voltage change divided by the current change when the load is applied;
    `growth` is relative to the cell's first resistance estimate.
    """
    return features.compute_step_resistance(Tables(spark, data_dir).samples())
