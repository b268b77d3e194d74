"""Rules for deriving `capacity`, the cumulative charge in Ah within a sample's stage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from fadeline.functions.clocks import SECONDS_PER_HOUR
from fadeline.functions.numbers import to_unified_unit, zero_if_missing
from fadeline.operators.timebase import time_step
from fadeline.operators.windows import cycle_window, running_frame, unbounded_frame
from fadeline.schema import CHARGE


def counter_sum() -> Column:
    """Return the sum of the `q_charge_mah` and `q_discharge_mah` counters, converted to Ah."""
    return to_unified_unit(
        zero_if_missing("q_charge_mah") + zero_if_missing("q_discharge_mah"), "mAh"
    )


def from_counter_sum(samples: DataFrame, cell: Sequence[str]) -> DataFrame:
    """Sum the two counters, for cyclers that report the inactive one as missing or zero."""
    return samples.withColumn("capacity", counter_sum())


def from_zero_in_stage(samples: DataFrame, cell: Sequence[str]) -> DataFrame:
    """Remove the counter offset by subtracting the minimum `capacity` per cycle and stage."""
    offset = F.min("capacity").over(unbounded_frame(cycle_window(cell, "charge_stage")))
    return samples.withColumn("capacity", col("capacity") - offset)


def from_stage_counter(samples: DataFrame, cell: Sequence[str]) -> DataFrame:
    """Take `charge_capacity` or `discharge_capacity` by stage, starting from zero."""
    counter = when(col("charge_stage") == CHARGE, col("charge_capacity")).otherwise(
        col("discharge_capacity")
    )
    return from_zero_in_stage(samples.withColumn("capacity", counter), cell)


def from_current_integral(samples: DataFrame, cell: Sequence[str]) -> DataFrame:
    """Derive capacity by coulomb counting per cycle and stage, for cyclers without a counter.

    Each signed time step is multiplied by the absolute current at its end. Samples with a null
    current contribute nothing and get a null capacity.
    """
    window = cycle_window(cell, "charge_stage")
    current = col("current")
    step = coalesce(time_step(window), lit(0.0))
    cumulative_ah = F.sum("coulombs").over(running_frame(window)) / SECONDS_PER_HOUR
    return (
        samples.withColumn("coulombs", F.abs(current) * step)
        .withColumn("capacity", when(current.isNotNull(), cumulative_ah))
        .drop("coulombs")
    )
