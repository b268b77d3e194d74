"""Rules that derive `charge_stage` from the signals a cycler records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, last, lit, when

from fadeline.functions.numbers import finite
from fadeline.operators import scans
from fadeline.operators.windows import cycle_window, running_frame
from fadeline.schema import (
    CHARGE,
    DISCHARGE,
    REST_AFTER_CHARGE,
    REST_AFTER_DISCHARGE,
    UNKNOWN_STAGE,
)

# A signal is idle at or below these magnitudes. In order: set points, measured current in the
# four-stage rule (with rest stages), and measured current in the two-stage rule.
IDLE_SET_POINT = 1e-5
REST_CURRENT_A = 0.001
IDLE_CURRENT_A = 0.01


def set_point_activity() -> Column:
    """Classify a sample as charge or discharge from `control_ma` and `control_v`.

    Returns null at rest. Discharge takes precedence if both conditions hold.
    """
    current = finite("control_ma")
    voltage = finite("control_v")
    return when(current < -IDLE_SET_POINT, DISCHARGE).when(
        (current > IDLE_SET_POINT) | (voltage > IDLE_SET_POINT), CHARGE
    )


def current_activity(threshold_a: float) -> Column:
    """Classify the measured current as charge or discharge, or null if idle or missing."""
    current = col("current")
    return when(current > threshold_a, CHARGE).when(current < -threshold_a, DISCHARGE)


def current_contradicts_stage() -> Column:
    """Check whether a non-idle current has the wrong sign for its charge or discharge stage."""
    stage = col("charge_stage")
    return stage.isin(CHARGE, DISCHARGE) & (current_activity(IDLE_CURRENT_A) != stage)


def rest_after(activity: Column) -> Column:
    """Return the rest stage after `activity`. A test's initial rest counts as rest after charge."""
    return when(activity == DISCHARGE, REST_AFTER_DISCHARGE).otherwise(
        REST_AFTER_CHARGE
    )


def assign_stages_from_activity(
    samples: DataFrame,
    cell: Sequence[str],
    activity: Column,
    block_size: int = scans.SAMPLES_PER_BLOCK,
) -> DataFrame:
    """Assign four stages, labelling rests by the cell's last activity, even across cycles."""
    blocked = scans.in_blocks(samples, "sample_idx", block_size)
    return (
        scans.scan(
            blocked,
            cell,
            "sample_idx",
            running={"last_activity": scans.latest(activity)},
        )
        .withColumn(
            "charge_stage", coalesce(activity, rest_after(col("last_activity")))
        )
        .drop("last_activity")
    )


def from_set_points(samples: DataFrame, cell: Sequence[str]) -> DataFrame:
    """Assign four stages from the cycler's set points, which are free of measurement noise."""
    return assign_stages_from_activity(samples, cell, set_point_activity())


def from_current_split(
    samples: DataFrame, cell: Sequence[str], threshold_a: float = REST_CURRENT_A
) -> DataFrame:
    """Assign four stages from the current, splitting the rests at the cycle's first discharge.

    Samples with a null current get the unknown stage.
    """
    activity = current_activity(threshold_a)
    has_discharged = bool_or(activity == DISCHARGE).over(
        running_frame(cycle_window(cell))
    )
    fallback_stage = (
        when(col("current").isNull(), UNKNOWN_STAGE)
        .when(has_discharged, REST_AFTER_DISCHARGE)
        .otherwise(REST_AFTER_CHARGE)
    )
    return samples.withColumn("charge_stage", coalesce(activity, fallback_stage))


def from_current_fill(
    samples: DataFrame, cell: Sequence[str], threshold_a: float = IDLE_CURRENT_A
) -> DataFrame:
    """Assign charge or discharge from the current, forward-filling idle samples within a cycle.

    Idle samples at the start of a cycle default to charge.
    """
    activity = current_activity(threshold_a)
    last_activity = last(activity, ignorenulls=True).over(
        running_frame(cycle_window(cell))
    )
    return samples.withColumn("charge_stage", coalesce(last_activity, lit(CHARGE)))


def from_status_text(samples: DataFrame, cell: Sequence[str]) -> DataFrame:
    """Assign discharge if `status_text` contains "discharge" (case-insensitive), else charge."""
    is_discharging = col("status_text").rlike("(?i)discharge")
    return samples.withColumn(
        "charge_stage", when(is_discharging, DISCHARGE).otherwise(CHARGE)
    )


def from_operation_type(samples: DataFrame, cell: Sequence[str]) -> DataFrame:
    """Assign charge or discharge from the `type` of each sample's operation."""
    is_charging = col("type") == "charge"
    return samples.withColumn(
        "charge_stage", when(is_charging, CHARGE).otherwise(DISCHARGE)
    )
