"""Per-cycle features that indicate ageing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lag,
    last,
    lit,
    max_by,
    min_by,
    skewness,
    try_divide,
    var_pop,
    when,
)

from fadeline import workspace
from fadeline.functions.clocks import SECONDS_PER_HOUR
from fadeline.functions.numbers import all_not_null, ratio_if_positive
from fadeline.operators import gates, scans
from fadeline.operators.stages import IDLE_CURRENT_A
from fadeline.operators.timebase import time_step
from fadeline.operators.windows import cycle_window, running_frame, unbounded_frame
from fadeline.schema import (
    CELL,
    CHARGE,
    CYCLE,
    DISCHARGE,
    REST_AFTER_CHARGE,
    REST_AFTER_DISCHARGE,
)


def stage_segments(samples: DataFrame) -> DataFrame:
    """Split each cycle into contiguous stage segments, with their extent and boundary values."""
    segment_no = count_if("opens_run").over(running_frame(cycle_window(CELL)))
    return (
        gates.with_steps(samples, CELL)
        .withColumn("segment_no", segment_no.cast("int"))
        .groupBy(*CYCLE, "segment_no", "charge_stage")
        .agg(
            F.min("sample_idx").alias("first_idx"),
            count("*").alias("n_samples"),
            (_last("time") - _first("time")).alias("duration_s"),
            _first("voltage").alias("start_voltage"),
            _last("voltage").alias("end_voltage"),
            F.max("capacity").alias("capacity"),
        )
    )


def cycle_summary(samples: DataFrame) -> DataFrame:
    """Aggregate capacities, efficiency, stage durations, voltage and temperature per cycle."""
    charge_ah = F.max(value_in_stages("capacity", CHARGE))
    discharge_ah = F.max(value_in_stages("capacity", DISCHARGE))
    return (
        samples.withColumn("step_s", greatest(time_step(cycle_window(CELL)), lit(0.0)))
        .groupBy(*CYCLE)
        .agg(
            charge_ah.alias("charge_ah"),
            discharge_ah.alias("discharge_ah"),
            ratio_if_positive(discharge_ah, charge_ah).alias("coulombic_efficiency"),
            _sum_in_stages("step_s", CHARGE).alias("charge_s"),
            _sum_in_stages("step_s", DISCHARGE).alias("discharge_s"),
            _sum_in_stages("step_s", REST_AFTER_CHARGE, REST_AFTER_DISCHARGE).alias(
                "rest_s"
            ),
            F.min("voltage").alias("min_voltage"),
            F.max("voltage").alias("max_voltage"),
            avg("temperature").alias("mean_temperature"),
            F.max("temperature").alias("max_temperature"),
        )
    )


def compute_cycle_energy(samples: DataFrame) -> DataFrame:
    """Compute per-cycle charge and discharge energy and cumulative throughput, excluding pauses."""
    step_s = col("step_s")
    energy_wh = col("voltage") * F.abs("current") * step_s / SECONDS_PER_HOUR
    charge_wh = _sum_in_stages("wh", CHARGE)
    discharge_wh = _sum_in_stages("wh", DISCHARGE)
    cycles = (
        samples.withColumn("step_s", time_step(cycle_window(CELL)))
        .withColumn(
            "wh", when((step_s >= 0) & (step_s < gates.INTERRUPTION_S), energy_wh)
        )
        .groupBy(*CYCLE)
        .agg(
            charge_wh.alias("charge_wh"),
            discharge_wh.alias("discharge_wh"),
            ratio_if_positive(discharge_wh, charge_wh).alias("energy_efficiency"),
        )
    )
    throughput = {"throughput_wh": scans.total(col("discharge_wh"))}
    return scans.scan_cell_cycles(workspace.materialize(cycles), running=throughput)


def split_charge_phases(samples: DataFrame, tolerance_v: float = 0.005) -> DataFrame:
    """Split each charge into constant-current (CC) and constant-voltage (CV) phases.

    The CV phase starts at the first reading within `tolerance_v` of the final charge voltage.
    """
    charge_samples = samples.filter(
        (col("charge_stage") == CHARGE) & (col("current") > IDLE_CURRENT_A)
    ).filter(all_not_null("time", "voltage", "capacity"))
    cv_idx = when(col("voltage") >= col("top") - tolerance_v, col("sample_idx"))
    cv_start_time = min_by("time", cv_idx)
    cv_start_capacity = min_by("capacity", cv_idx)
    return (
        charge_samples.withColumn(
            "top", last("voltage").over(unbounded_frame(cycle_window(CELL)))
        )
        .groupBy(*CYCLE)
        .agg(
            _last("voltage").alias("top_voltage"),
            (cv_start_time - _first("time")).alias("cc_s"),
            (_last("time") - cv_start_time).alias("cv_s"),
            (cv_start_capacity - _first("capacity")).alias("cc_ah"),
            (_last("capacity") - cv_start_capacity).alias("cv_ah"),
            _last("current").alias("end_current"),
        )
    )


def compute_relaxation_stats(samples: DataFrame, min_points: int = 3) -> DataFrame:
    """Compute voltage statistics for the rest period after each cycle's last charge."""
    stage = col("charge_stage")
    charge_end = F.max(value_in_stages("sample_idx", CHARGE)).over(
        unbounded_frame(cycle_window(CELL))
    )
    has_variance = F.max("voltage") > F.min("voltage")
    return (
        samples.filter(stage.isin(CHARGE, REST_AFTER_CHARGE))
        .withColumn("charge_end", charge_end)
        .filter((col("sample_idx") > col("charge_end")) & col("voltage").isNotNull())
        .groupBy(*CYCLE)
        .agg(
            count("*").alias("n_points"),
            F.max("voltage").alias("max_voltage"),
            avg("voltage").alias("mean_voltage"),
            (_first("voltage") - _last("voltage")).alias("voltage_drop"),
            when(has_variance, var_pop("voltage")).otherwise(0.0).alias("variance"),
            when(has_variance, skewness("voltage")).alias("skewness"),
        )
        .filter(col("n_points") >= min_points)
    )


def compute_step_resistance(
    samples: DataFrame, min_load_a: float = 0.1, max_step_s: float = 10
) -> DataFrame:
    """Compute internal resistance and its growth from each cycle's first rest-to-load step."""
    window = cycle_window(CELL)
    lag_cols = {
        f"{name}_before": lag(name).over(window)
        for name in ("time", "voltage", "current")
    }

    def diff(col_name: str) -> Column:
        return col(col_name) - col(f"{col_name}_before")

    is_load_step = (
        (F.abs("current_before") <= IDLE_CURRENT_A)
        & (col("current") < -min_load_a)
        & diff("time").between(0, max_step_s)
        & diff("voltage").isNotNull()
    )
    load_steps = (
        samples.withColumns(lag_cols)
        .filter(is_load_step)
        .groupBy(*CYCLE)
        .agg(
            F.min("sample_idx").alias("sample_idx"),
            _first(try_divide(diff("voltage"), diff("current"))).alias(
                "resistance_ohm"
            ),
        )
    )
    resistance = col("resistance_ohm")
    initial_resistance = {"initial": scans.earliest(resistance)}
    return (
        scans.scan_cell_cycles(
            workspace.materialize(load_steps), overall=initial_resistance
        )
        .withColumn("growth", ratio_if_positive(resistance, col("initial")))
        .drop("initial")
    )


def value_in_stages(col_name: str, *stages: int) -> Column:
    """Return the column's value for samples in the given stages, and null otherwise."""
    return when(col("charge_stage").isin(*stages), col(col_name))


def _sum_in_stages(col_name: str, *stages: int) -> Column:
    return coalesce(F.sum(value_in_stages(col_name, *stages)), lit(0.0))


def _first(value: Column | str) -> Column:
    return min_by(value, "sample_idx")


def _last(value: Column | str) -> Column:
    return max_by(value, "sample_idx")
