"""State of health (SOH), end of life and their distributions across cells."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    max_by,
    product,
    regr_slope,
    when,
)

from fadeline.analytics.curves import capacity_fade
from fadeline.functions.numbers import all_not_null, ratio_if_positive
from fadeline.operators import scans
from fadeline.operators.lookups import look_up
from fadeline.operators.quantiles import exact_quantiles
from fadeline.operators.windows import running_frame
from fadeline.schema import CELL, CYCLE

END_OF_LIFE_SOH = 0.8


def filter_original_cells(catalogue: DataFrame) -> DataFrame:
    """Exclude continuation records, so that cycle numbers represent cell age."""
    return catalogue.filter(col("continues_cell_id").isNull())


def compute_health_by_cycle(samples: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return cycles with a non-null `soh` (capacity / rated capacity) and their cell attributes."""
    return _with_soh(samples, catalogue).filter(all_not_null("soh"))


def state_of_health(samples: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute SOH, capacity retention and cumulative equivalent full cycles for each cycle."""
    cycles = scans.scan_cell_cycles(
        _with_soh(samples, catalogue).select(*CYCLE, "capacity", "soh"),
        running={"equivalent_cycles": scans.total(col("soh"))},
        overall={"initial": scans.earliest(col("capacity"))},
    )
    retention = ratio_if_positive(col("capacity"), col("initial"))
    return cycles.select(
        *CYCLE, "soh", retention.alias("retention"), "equivalent_cycles"
    )


def cycle_life(health: DataFrame, eol_soh: float = END_OF_LIFE_SOH) -> DataFrame:
    """Find the first cycle from which each cell's SOH stays permanently at or below `eol_soh`."""
    cycle = col("cycle_number")
    is_degraded = col("soh") <= eol_soh
    last_healthy = {"last_healthy": scans.largest(when(~is_degraded, cycle))}
    is_end_of_life = col("last_healthy").isNull() | (cycle > col("last_healthy"))
    return (
        scans.scan_cell_cycles(health.select(*CYCLE, "soh"), overall=last_healthy)
        .groupBy(*CELL)
        .agg(
            F.max(cycle).alias("last_cycle"),
            max_by("soh", cycle).alias("last_soh"),
            max_by(is_degraded, cycle).alias("reached"),
            F.min(when(is_end_of_life, cycle)).alias("life_cycles"),
            F.min(when(is_degraded, cycle)).alias("first_below"),
        )
    )


def compute_fade_bands(health: DataFrame) -> DataFrame:
    """Compute the 10th, 50th and 90th percentiles of SOH by chemistry and cycle."""
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    bands = exact_quantiles(
        health, ["chemistry", "cycle_number"], "soh", quantiles, bin_width=0.005
    )
    return bands.withColumnRenamed("n", "n_cells")


def compare_fade_rates(health: DataFrame, min_cycles: int = 3) -> DataFrame:
    """Compare SOH loss per cycle (a least-squares slope per cell) across test conditions."""
    condition_cols = ["chemistry", "ambient_c", "charge_rate"]
    return (
        health.groupBy(*CELL, *condition_cols)
        .agg(
            (0 - regr_slope("soh", "cycle_number")).alias("rate"), count("*").alias("n")
        )
        .filter(col("n") >= min_cycles)
        .groupBy(condition_cols)
        .agg(
            count("*").alias("n_cells"),
            avg("rate").alias("mean_rate"),
            F.min("rate").alias("min_rate"),
            F.max("rate").alias("max_rate"),
        )
    )


def survival_curve(lifetimes: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Estimate Kaplan-Meier survival by chemistry, censoring tests stopped before end of life.

    The windows process one row per distinct event cycle, regardless of the number of cells.
    """
    event_counts = (
        lifetimes.join(catalogue.select(*CELL, "chemistry"), list(CELL))
        .groupBy(
            "chemistry", coalesce("life_cycles", "last_cycle").alias("cycle_number")
        )
        .agg(
            count_if("reached").alias("n_failed"),
            count_if(~col("reached")).alias("n_censored"),
        )
    )
    chemistry_window = Window.partitionBy("chemistry")
    desc_window = running_frame(chemistry_window.orderBy(desc("cycle_number")))
    n_at_risk = F.sum(col("n_failed") + col("n_censored")).over(desc_window)
    survival = product(1 - col("n_failed") / col("n_at_risk"))
    return event_counts.withColumn("n_at_risk", n_at_risk).select(
        "chemistry",
        "cycle_number",
        "n_at_risk",
        "n_failed",
        "n_censored",
        survival.over(running_frame(chemistry_window.orderBy("cycle_number"))).alias(
            "survival"
        ),
    )


def _with_soh(samples: DataFrame, catalogue: DataFrame) -> DataFrame:
    return (
        capacity_fade(samples.filter(all_not_null("capacity")))
        .transform(look_up, catalogue, "left")
        .withColumn("soh", ratio_if_positive(col("capacity"), col("nominal_ah")))
    )
