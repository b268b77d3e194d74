"""Jobs that profile, validate and normalise the archive of unified samples."""

from pyspark.sql import DataFrame, SparkSession

from fadeline.analytics import chains, cleaning, holdings, quality
from fadeline.schema import require_columns
from fadeline.sinks.reports import quarantine
from fadeline.sources.tables import TABLE_COLUMNS, Tables, unify_archive
from fadeline.workspace import resolve_output_dir


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the archive by batch, by dataset and in total.

    Each row has exact counts of cells, cycles and samples, the fraction of samples with a
    temperature, and the voltage and current ranges. A null name marks a rollup total.
    """
    tables = Tables(spark, data_dir)
    return holdings.dataset_overview(tables.samples(), tables.catalogue())


def cell_cycle_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each catalogued cell's cycles and the gaps in their numbering.

    Gaps are cycles dropped by the quality checks. Cells without samples appear with zero counts.
    """
    tables = Tables(spark, data_dir)
    return holdings.build_cycle_inventory(tables.samples(), tables.catalogue())


def approx_signal_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of each signal by dataset and stage, for choosing thresholds.

    The 1st, 25th, 50th, 75th and 99th percentiles are actual readings with a rank error of at most
    about 0.04 %.
    """
    tables = Tables(spark, data_dir)
    return holdings.estimate_signal_quantiles(tables.samples(), tables.catalogue())


def approx_thermal_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct cells and cycles in each temperature bin.

    Bins are 5 degrees Celsius wide, and a null dataset marks the total across datasets. Use this to
    find conditions that would be underrepresented when training a model on the archive.
    """
    tables = Tables(spark, data_dir)
    return holdings.estimate_thermal_exposure(tables.samples(), tables.catalogue())


def stitch_continuation_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each record's root cell and the offset that makes its cycle numbering continuous.

    A test may have been interrupted any number of times. Records with circular references have no
    root and get nulls.
    """
    tables = Tables(spark, data_dir)
    return chains.resolve_continuation_chains(tables.samples(), tables.catalogue())


def cycle_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the structural quality checks on every archived cycle.

    Returns each cycle's stages, runs and largest gap with the results of the three checks. No
    cycles are dropped, so data from any source can be compared.
    """
    return quality.cycle_quality_profile(Tables(spark, data_dir).samples())


def coulomb_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each recorded discharge capacity against the integral of its current.

    A cycle is flagged `suspect` unless the two agree within 2 %. This detects miscalibrated
    counters and unlogged pauses.
    """
    return quality.coulomb_count_audit(Tables(spark, data_dir).samples())


def validate_unified_samples(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate the archive's schema and quarantine samples that violate the unified format's rules.

    Returns one row per sample and violated rule: a missing value, time that does not start at zero
    or that decreases, a current with the wrong sign, or a negative capacity.
    """
    raw_samples = Tables(spark, data_dir).read_as_stored("archive_samples")
    samples = unify_archive(
        require_columns(raw_samples, TABLE_COLUMNS["archive_samples"])
    )
    violations = quality.find_convention_violations(samples)
    quarantined = quarantine(violations, resolve_output_dir(spark, output), "samples")
    return quarantined.select("cell_id", "sample_idx", "rule", "cycle_number")


def realign_unified_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise all cells to continuous time per cycle, four stages and zero-based capacities.

    Conversion preserves each laboratory's conventions. This job removes those differences so cells
    can be compared sample by sample. All samples are returned.
    """
    return quality.normalize_samples(Tables(spark, data_dir).samples()).select(
        "cell_id", "sample_idx", "cycle_number", "time", "charge_stage", "capacity"
    )


def repair_sensor_glitches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect out-of-range voltages and temperatures, and interpolate them from nearby readings.

    Returns one proposed correction per invalid reading. The archive itself is not modified.
    """
    return cleaning.interpolate_invalid_readings(Tables(spark, data_dir).samples())


def suggest_cell_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify cells to exclude from lifetime studies, with the reasons for each.

    A cell is listed if it is a continuation of another, has no known state of health, has many
    capacity outliers, or never reached end of life. Interrupted tests are evaluated across all
    their records.
    """
    tables = Tables(spark, data_dir)
    return cleaning.find_exclusion_candidates(tables.samples(), tables.catalogue())


def sample_review_cycles(
    spark: SparkSession, data_dir: str, per_batch: int = 5, seed: int = 0
) -> DataFrame:
    """Draw a reproducible sample of whole cycles, stratified by batch, for manual review.

    Cycles are sampled uniformly within each batch, regardless of their logging frequency.
    """
    tables = Tables(spark, data_dir)
    return quality.sample_cycles(tables.samples(), tables.catalogue(), per_batch, seed)
