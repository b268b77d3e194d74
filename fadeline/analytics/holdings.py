"""Archive summaries: inventories, signal ranges and test condition coverage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lag,
    lit,
    map_from_arrays,
    size,
    sort_array,
    spark_partition_id,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from fadeline.functions import vectors
from fadeline.functions.numbers import all_not_null
from fadeline.operators import scans
from fadeline.operators.inventory import summarize_cells
from fadeline.operators.lookups import look_up, join_cell_attributes
from fadeline.schema import CELL, CELL_NAMES, CYCLE, DISCHARGE

# KLL sketches of this size have a rank error below 0.04% with 99% confidence.
QUANTILE_SKETCH_SIZE = 8_192
SKETCHES_PER_SHARD = 1_000

# HyperLogLog sketches with 2^14 registers have a standard error below 1%.
SKETCH_BITS = 14


def build_store_manifest(samples: DataFrame) -> DataFrame:
    """Build a manifest with one summary row per named cell in a converted store."""
    extra_aggs = {
        "n_discharge": (count_if(col("charge_stage") == DISCHARGE), F.sum),
        "n_temperature": (count("temperature"), F.sum),
        "max_capacity": (F.max("capacity"), F.max),
    }
    return summarize_cells(samples, CELL_NAMES, extra_aggs).select(
        *CELL_NAMES,
        "n_samples",
        "n_discharge",
        "n_temperature",
        "n_cycles",
        "first_cycle",
        "last_cycle",
        "max_capacity",
    )


def compute_store_checksums(samples: DataFrame) -> DataFrame:
    """Compute control totals per named cell for reconciling a copy against its source."""
    extra_aggs = {
        "first_idx": (F.min("sample_idx"), F.min),
        "last_idx": (F.max("sample_idx"), F.max),
        "n_temperature": (count("temperature"), F.sum),
        "voltage_sum": (F.sum("voltage"), F.sum),
    }
    totals = summarize_cells(samples, CELL_NAMES, extra_aggs)
    return totals.select(*CELL_NAMES, "n_samples", "n_cycles", *extra_aggs)


def compute_cycle_extents(samples: DataFrame) -> DataFrame:
    """Compute the sample count, index range and peak temperature per named cell and cycle."""
    return samples.groupBy(*CELL_NAMES, "cycle_number").agg(
        count("*").alias("n_samples"),
        F.min("sample_idx").alias("first_pos"),
        F.max("sample_idx").alias("last_pos"),
        F.max("temperature").alias("max_temperature"),
    )


def build_cycle_inventory(
    samples: DataFrame, catalogue: DataFrame, block_size: int = scans.CYCLES_PER_BLOCK
) -> DataFrame:
    """Summarize each catalogued cell's cycles and the numbering gaps left by dropped cycles."""

    def get_max_step(numbers: Column) -> Column:
        next_numbers = vectors.tail(numbers, size(numbers) - 1)
        return array_max(
            zip_with(next_numbers, numbers, lambda curr, prev: curr - prev)
        )

    # Measure gaps within each block of cycle numbers, then between adjacent blocks.
    cycle_number = col("cycle_number").cast("bigint")
    block_stats = (
        samples.groupBy(*CYCLE)
        .agg(count("*").alias("n_samples"))
        .transform(scans.in_blocks, "cycle_number", block_size)
        .groupBy(*CELL, scans.BLOCK)
        .agg(
            F.sum("n_samples").alias("n_samples"),
            count("*").alias("n_cycles"),
            F.min(cycle_number).alias("first"),
            F.max(cycle_number).alias("last"),
            get_max_step(sort_array(collect_list(cycle_number))).alias("step"),
        )
    )
    boundary_step = col("first") - lag("last").over(
        Window.partitionBy(*CELL).orderBy("first")
    )
    cell_stats = (
        block_stats.withColumn("step", greatest("step", boundary_step))
        .groupBy(*CELL)
        .agg(
            F.sum("n_samples").alias("n_samples"),
            F.sum("n_cycles").alias("n_cycles"),
            F.min("first").cast("int").alias("first_cycle"),
            F.max("last").cast("int").alias("last_cycle"),
            (F.max("last") - F.min("first") + 1 - F.sum("n_cycles")).alias("n_missing"),
            (F.max("step") - 1).alias("longest_hole"),
        )
    )
    count_cols = ["n_samples", "n_cycles", "n_missing", "longest_hole"]
    return (
        catalogue.select(*CELL)
        .join(cell_stats, list(CELL), "left")
        .fillna(0, count_cols)
    )


def dataset_overview(samples: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Roll up counts, temperature coverage and signal ranges by batch, by dataset and overall."""
    range_aggs = {
        "min_voltage": (F.min("voltage"), F.min),
        "max_voltage": (F.max("voltage"), F.max),
        "min_current": (F.min("current"), F.min),
        "max_current": (F.max("current"), F.max),
    }
    extra_aggs = {"n_temperature": (count("temperature"), F.sum), **range_aggs}
    rollup_keys = expr(
        "stack(3, dataset, batch, dataset, NULL, NULL, NULL) AS (dataset, batch)"
    )
    # A zero-count placeholder ensures a grand total row even when the archive is empty.
    placeholder = samples.sparkSession.sql("SELECT 0L AS n_cycles, 0L AS n_samples")
    return (
        summarize_cells(samples, CELL, extra_aggs)
        .join(catalogue, list(CELL))
        .select(rollup_keys, *CELL, "n_cycles", "n_samples", *extra_aggs)
        .unionByName(placeholder, allowMissingColumns=True)
        .groupBy("dataset", "batch")
        .agg(
            count("cell_id").alias("n_cells"),
            F.sum("n_cycles").alias("n_cycles"),
            F.sum("n_samples").alias("n_samples"),
            try_divide(F.sum("n_temperature"), F.sum("n_samples")).alias(
                "temperature_share"
            ),
            *[combine(name).alias(name) for name, (_, combine) in range_aggs.items()],
        )
    )


def estimate_signal_quantiles(
    samples: DataFrame,
    catalogue: DataFrame,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    signals: Sequence[str] = ("voltage", "current", "temperature"),
) -> DataFrame:
    """Compute approximate percentiles of each signal by dataset and stage.

    Each task aggregates its samples into one KLL sketch per group. The sketches are merged in two
    levels, so no single task has to merge all of them.
    """
    group_keys = ["dataset", "charge_stage"]
    sketches = [
        kll_sketch_agg_double(name, QUANTILE_SKETCH_SIZE).alias(name)
        for name in signals
    ]
    quantiles = lit([percentile / 100 for percentile in percentiles])
    estimates = when(
        col("n_values") > 0, kll_sketch_get_quantile_double("sketch", quantiles)
    )
    by_percentile = map_from_arrays(lit(list(percentiles)), estimates)
    return (
        join_cell_attributes(samples, catalogue.select(*CELL, "dataset"))
        .withColumn("shard", floor(spark_partition_id() / SKETCHES_PER_SHARD))
        .groupBy(*group_keys, "shard")
        .agg(*sketches)
        .unpivot(group_keys, list(signals), "signal", "sketch")
        .groupBy(*group_keys, "signal")
        .agg(kll_merge_agg_double("sketch").alias("sketch"))
        .withColumn("n_values", kll_sketch_get_n_double("sketch"))
        .select("*", explode(by_percentile).alias("percentile", "estimate"))
        .select(*group_keys, "signal", "percentile", "n_values", "estimate")
    )


def estimate_thermal_exposure(
    samples: DataFrame, catalogue: DataFrame, band_width_c: float = 5
) -> DataFrame:
    """Estimate distinct cell and cycle counts per temperature band, by dataset and overall."""
    # Skip `floor` for extreme outliers: they could overflow its integer result and are already whole.
    scaled = col("temperature") / band_width_c
    band_idx = when(F.abs(scaled) < 2.0**53, floor(scaled).cast("double")).otherwise(
        scaled
    )
    cell_hash = xxhash64(*CELL)
    cycle_hash = xxhash64(*CYCLE)
    sketches = (
        samples.filter(all_not_null("temperature"))
        .groupBy(*CYCLE, (band_idx * band_width_c).alias("band_c"))
        .agg(count("*").alias("n_samples"))
        .transform(look_up, catalogue.select(*CELL, "dataset"))
        .groupBy("dataset", "band_c")
        .agg(
            F.sum("n_samples").alias("n_samples"),
            hll_sketch_agg(cell_hash, SKETCH_BITS).alias("cells"),
            hll_sketch_agg(cycle_hash, SKETCH_BITS).alias("cycles"),
        )
    )
    return sketches.groupingSets(
        [("dataset", "band_c"), ("band_c",)], "dataset", "band_c"
    ).agg(
        F.sum("n_samples").alias("n_samples"),
        hll_sketch_estimate(hll_union_agg("cells")).alias("approx_cells"),
        hll_sketch_estimate(hll_union_agg("cycles")).alias("approx_cycles"),
    )
