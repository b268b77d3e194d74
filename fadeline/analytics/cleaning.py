"""Data cleaning suggestions for the archive: readings to repair and cells to exclude."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    equal_null,
    expr,
    inline,
    isnull,
    last,
    least,
    lit,
    struct,
    when,
)

from fadeline.analytics.chains import resolve_continuation_chains
from fadeline.analytics.degradation import smooth_capacity
from fadeline.analytics.health import END_OF_LIFE_SOH
from fadeline.functions.numbers import ratio_if_positive
from fadeline.operators.windows import cycle_window, preceding_frame
from fadeline.schema import CELL, CYCLE

# Physically possible ranges for a lithium-ion cell under test, in volts and degrees Celsius.
PLAUSIBLE_RANGES = {"voltage": (1.0, 5.0), "temperature": (-60.0, 150.0)}


def is_plausible(signal: str) -> Column:
    """Check whether a reading is within its signal's range; return null if it is missing."""
    return col(signal).between(*PLAUSIBLE_RANGES[signal])


def interpolate_invalid_readings(samples: DataFrame) -> DataFrame:
    """Return one row per out-of-range reading, with an estimate of its true value.

    The estimate is interpolated by sample index between the nearest valid readings in the same
    cycle and stage, since signals are discontinuous between stages. If only one side has a valid
    reading, that value is used. If neither does, the estimate is null.
    """
    readings = [
        struct(
            lit(signal).alias("signal"),
            col(signal).alias("reading"),
            is_plausible(signal).alias("plausible"),
        )
        for signal in PLAUSIBLE_RANGES
    ]
    # Invalid readings are rare, so filter to the affected cycles before sorting.
    invalid_cycles = samples.filter(
        ~least(*map(is_plausible, PLAUSIBLE_RANGES))
    ).select(*CYCLE)
    affected_samples = samples.join(invalid_cycles.distinct(), list(CYCLE), "semi")

    last_valid = last(
        when(col("plausible"), struct("sample_idx", "reading")), ignorenulls=True
    )
    desc_window = Window.partitionBy(*CYCLE, "charge_stage", "signal").orderBy(
        desc("sample_idx")
    )
    interpolated = expr("""
        before.reading + (after.reading - before.reading)
            * (sample_idx - before.sample_idx) / (after.sample_idx - before.sample_idx)
    """)
    return (
        affected_samples.select(
            *CYCLE, "charge_stage", "sample_idx", inline(array(*readings))
        )
        .withColumn(
            "before",
            last_valid.over(
                preceding_frame(cycle_window(CELL, "charge_stage", "signal"))
            ),
        )
        .withColumn("after", last_valid.over(preceding_frame(desc_window)))
        .filter("NOT plausible")
        .withColumn(
            "repaired", coalesce(interpolated, "before.reading", "after.reading")
        )
        .select(*CELL, "sample_idx", "signal", "cycle_number", "reading", "repaired")
    )


def find_exclusion_candidates(
    samples: DataFrame, catalogue: DataFrame, max_outlier_share: float = 0.1
) -> DataFrame:
    """Return the cells that would bias a lifetime study, each with the first matching reason.

    Continuation records are labelled `continued`. Root records are evaluated together with all
    their continuations: `unmeasured` if state of health is unknown, `noisy` if too many capacities
    are outliers, and `unfinished` if the smoothed capacity never reached end of life.
    """
    record_stats = (
        smooth_capacity(samples)
        .groupBy(*CELL)
        .agg(
            F.min("smoothed").alias("lowest"),
            count_if("outlier").alias("n_outliers"),
            count("*").alias("n_cycles"),
        )
    )
    chains = resolve_continuation_chains(samples, catalogue).select(
        *CELL, "root_cell_id", coalesce("root_cell_id", "cell_id").alias("chain")
    )
    chain_stats = (
        chains.join(catalogue, list(CELL))
        .join(record_stats, list(CELL))
        .groupBy("chain")
        .agg(
            F.min(ratio_if_positive(col("lowest"), col("nominal_ah"))).alias(
                "lowest_soh"
            ),
            (F.sum("n_outliers") / F.sum("n_cycles")).alias("outlier_share"),
        )
    )
    reason = (
        when(~equal_null("root_cell_id", "cell_id"), "continued")
        .when(isnull("lowest_soh"), "unmeasured")
        .when(col("outlier_share") > max_outlier_share, "noisy")
        .when(col("lowest_soh") > END_OF_LIFE_SOH, "unfinished")
    )
    return (
        chains.join(chain_stats, "chain", "left")
        .select(*CELL, reason.alias("reason"), "lowest_soh", "outlier_share")
        .filter("reason IS NOT NULL")
    )
