"""Anomaly detection for cycles that pass the rule-based quality gates.

The gates only check a cycle's structure. They do not catch sensor glitches, miscalibrated counters,
currents with the wrong sign or capacity spikes. This module estimates a baseline range for a few
indicators per dataset and chemistry, and scores cycles by their deviation from it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    lag,
    lit,
    percentile_approx,
    struct,
    when,
)

from fadeline import workspace
from fadeline.analytics.degradation import smooth_capacity
from fadeline.analytics.features import value_in_stages
from fadeline.functions.clocks import SECONDS_PER_HOUR
from fadeline.functions.numbers import all_not_null, ratio_if_positive
from fadeline.operators import gates, scans, stages
from fadeline.operators.lookups import look_up
from fadeline.operators.windows import cycle_window
from fadeline.schema import CELL, CHARGE, CYCLE, DISCHARGE

# Lower bound on each indicator's robust standard deviation, so that measurement noise is not
# flagged as anomalous in a group of nearly identical cycles.
MIN_SPREADS = {
    "capacity_jump": 0.005,
    "coulombic_efficiency": 0.005,
    "counter_agreement": 0.005,
    "wrong_sign_share": 0.002,
    "min_voltage": 0.02,
    "max_voltage": 0.02,
    "temperature_range": 0.5,
}

# In a normal distribution, p10 and p90 are `_DECILE_RANGE` standard deviations apart.
_DECILES = (0.1, 0.5, 0.9)
_DECILE_RANGE = 2.563


def cycle_indicators(samples: DataFrame) -> DataFrame:
    """Compute anomaly indicators for uninterrupted cycles with both a charge and a discharge."""
    # Compare the counter with the integrated current over discharge steps where both are non-null.
    deltas = {
        "counted_ah": col("capacity") - lag("capacity").over(cycle_window(CELL)),
        "drawn_ah": F.abs("current") * col("step_s") / SECONDS_PER_HOUR,
    }
    is_comparable = (
        (col("charge_stage") == DISCHARGE) & ~col("opens_run") & all_not_null(*deltas)
    )
    counter_ah, integrated_ah = (
        F.sum(when(is_comparable, col(name))) for name in deltas
    )
    charge_ah, discharge_ah = (
        F.max(value_in_stages("capacity", stage)) for stage in (CHARGE, DISCHARGE)
    )
    aggregates = {
        "coulombic_efficiency": ratio_if_positive(discharge_ah, charge_ah),
        "counter_agreement": ratio_if_positive(integrated_ah, counter_ah),
        "wrong_sign_share": count_if(stages.current_contradicts_stage()) / count("*"),
        "min_voltage": F.min("voltage"),
        "max_voltage": F.max("voltage"),
        "temperature_range": F.max("temperature") - F.min("temperature"),
    }
    capacity_jump = ratio_if_positive(col("capacity"), col("smoothed")).alias(
        "capacity_jump"
    )
    return (
        gates.with_steps(samples, CELL)
        .withColumns(deltas)
        .transform(gates.measure_cycles, CELL, aggregates)
        .filter(gates.charged_and_discharged().passes() & gates.continuous().passes())
        .join(
            smooth_capacity(samples).select(*CYCLE, capacity_jump), list(CYCLE), "left"
        )
        .select(*CYCLE, *MIN_SPREADS)
    )


def score_cycles(
    samples: DataFrame, catalogue: DataFrame, threshold: float = 6.0
) -> DataFrame:
    """Score and rank every cycle that passes the gates; `rank` 1 is the most anomalous.

    `score` is the largest absolute robust z-score of any indicator, relative to cycles of the same
    dataset and chemistry, and `cause` names that indicator. The baseline uses percentiles because,
    unlike means, they are not skewed by the anomalies themselves.
    """
    # A struct join key makes the join null-safe when the dataset or chemistry is unknown.
    indicators = workspace.materialize(
        cycle_indicators(samples)
        .transform(look_up, catalogue.select(*CELL, "dataset", "chemistry"), "left")
        .select(*CYCLE, struct("dataset", "chemistry").alias("peers"), *MIN_SPREADS)
    )
    deciles = {
        name: percentile_approx(name, _DECILES, accuracy=1000) for name in MIN_SPREADS
    }
    baselines = indicators.groupBy("peers").agg(
        *[deciles[name].alias(f"usual_{name}") for name in deciles]
    )
    with_baselines = look_up(indicators, baselines, key="peers", block_size=1)
    max_deviation = greatest(*[_deviation(name) for name in MIN_SPREADS])
    scored = workspace.materialize(
        with_baselines.withColumn("worst", max_deviation).select(*CYCLE, "worst.*")
    )
    return scored.join(_ranks(scored), "score").select(
        *CYCLE, "score", "rank", "cause", (col("score") > threshold).alias("abnormal")
    )


def _deviation(indicator: str) -> Column:
    p10, median, p90 = (get(f"usual_{indicator}", index) for index in range(3))
    robust_stddev = greatest((p90 - p10) / _DECILE_RANGE, lit(MIN_SPREADS[indicator]))
    score = coalesce(F.abs(col(indicator) - median) / robust_stddev, lit(0.0))
    return struct(score.alias("score"), lit(indicator).alias("cause"))


def _ranks(scored: DataFrame) -> DataFrame:
    """Compute the global rank of each distinct score without a single-partition sort."""
    score_counts = scored.groupBy("score").agg(count("*").alias("copies"))
    # Scores span orders of magnitude, so bucket them into blocks on a log scale.
    keyed = score_counts.selectExpr(
        "*", "0 AS fleet", "-score AS place", "-log1p(score) AS magnitude"
    )
    running_aggs = {"up_to": scans.total(col("copies"))}
    cumulative = scans.scan(
        scans.in_blocks(keyed, "magnitude", 0.001), ["fleet"], "place", running_aggs
    )
    return cumulative.select("score", (col("up_to") - col("copies") + 1).alias("rank"))
