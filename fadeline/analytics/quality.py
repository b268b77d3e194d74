"""Data quality checks and normalization for unified samples from any source."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lag,
    lit,
    row_number,
    sort_array,
    try_divide,
    when,
    xxhash64,
)

from fadeline.analytics.curves import filter_discharge_samples
from fadeline.functions.clocks import SECONDS_PER_HOUR
from fadeline.functions.numbers import all_not_null
from fadeline.operators import capacity, gates, stages, timebase
from fadeline.operators.lookups import look_up
from fadeline.operators.windows import cycle_window
from fadeline.schema import CELL, CHARGE, CYCLE, REST_AFTER_DISCHARGE


def cycle_quality_profile(samples: DataFrame) -> DataFrame:
    """Return each cycle's metrics and the result of each structural quality check."""
    # Pre-aggregate by stage so that `collect_list` only handles a few rows per cycle.
    stage_metrics = gates.measure_cycles(
        gates.with_steps(samples, CELL), [*CELL, "charge_stage"]
    )
    stages_present = sort_array(collect_list("charge_stage")).cast("array<string>")
    cycle_metrics = stage_metrics.groupBy(*CYCLE).agg(
        array_join(stages_present, ",").alias("stages"),
        *[F.sum(name).alias(name) for name in ("n_samples", "n_runs")],
        *[F.max(name).alias(name) for name in ("max_gap", "charged", "discharged")],
    )
    return cycle_metrics.select(
        *CYCLE,
        "n_samples",
        "stages",
        "n_runs",
        "max_gap",
        gates.charged_and_discharged().passes().alias("complete"),
        gates.stage_runs().passes().alias("four_runs"),
        gates.continuous().passes().alias("continuous"),
    )


def coulomb_count_audit(
    samples: DataFrame, min_ratio: float = 0.98, max_ratio: float = 1.02
) -> DataFrame:
    """Compare each discharge's capacity counter with its integrated current.

    A ratio outside the limits suggests a miscalibrated counter or an unlogged pause.
    """
    charge_ah = (
        F.abs("current") * timebase.time_step(cycle_window(CELL)) / SECONDS_PER_HOUR
    )
    return (
        filter_discharge_samples(samples)
        .withColumn("charge_ah", charge_ah)
        .groupBy(*CYCLE)
        .agg(
            coalesce(F.sum("charge_ah"), lit(0.0)).alias("integrated_ah"),
            (F.max("capacity") - F.min("capacity")).alias("counter_ah"),
        )
        .withColumn("ratio", try_divide("integrated_ah", "counter_ah"))
        .withColumn(
            "suspect", ~col("ratio").between(min_ratio, max_ratio).eqNullSafe(True)
        )
    )


def find_convention_violations(samples: DataFrame) -> DataFrame:
    """Return samples that violate the unified schema's conventions, one row per violated `rule`."""
    window = cycle_window(CELL)
    time = col("time")
    rules = {
        "missing_value": ~all_not_null("time", "voltage", "current", "capacity"),
        "unknown_stage": ~col("charge_stage").between(CHARGE, REST_AFTER_DISCHARGE),
        "time_not_from_zero": (row_number().over(window) == 1) & (time != 0),
        "time_backwards": time < lag(time).over(window),
        "current_sign": stages.current_contradicts_stage(),
        "negative_capacity": col("capacity") < 0,
    }
    violations = array(*[when(col(name), name) for name in rules])
    return (
        samples.withColumns(rules)
        .filter(greatest(*rules))
        .select(*samples.columns, explode(violations).alias("rule"))
        .filter(all_not_null("rule"))
    )


def normalize_samples(samples: DataFrame) -> DataFrame:
    """Normalize samples so that cells from different sources are comparable.

    Each cycle gets a monotonic time axis and four stages. Capacity is rebased to start at zero
    within each originally recorded stage.
    """
    return (
        samples.repartition(*CYCLE)
        .transform(capacity.from_zero_in_stage, CELL)
        .transform(stages.from_current_split, CELL)
        .transform(timebase.never_falling, CELL)
    )


def sample_cycles(
    samples: DataFrame, catalogue: DataFrame, cycles_per_batch: int = 5, seed: int = 0
) -> DataFrame:
    """Sample whole cycles from each batch, uniformly and without replacement.

    Selects the cycles with the smallest seeded hash, so the result is independent of row order and
    retries, and each task shuffles at most `cycles_per_batch` cycles from a batch.
    """
    batch_keys = ["dataset", "batch"]
    population = (
        samples.groupBy(*CYCLE)
        .agg(count("*").alias("n_samples"))
        .transform(look_up, catalogue.select(*CELL, *batch_keys))
    )
    batch_sizes = population.groupBy(batch_keys).agg(
        count("*").alias("batch_cycles_total")
    )
    batch_window = Window.partitionBy(batch_keys)
    hash_window = batch_window.orderBy(xxhash64(lit(seed), *CYCLE), *CYCLE)
    return (
        population.withColumn("place", row_number().over(hash_window))
        .filter(col("place") <= cycles_per_batch)
        .withColumn("draw_no", row_number().over(batch_window.orderBy(*CYCLE)))
        .join(batch_sizes, batch_keys)
        .select(*batch_keys, "draw_no", *CYCLE, "n_samples", "batch_cycles_total")
    )
