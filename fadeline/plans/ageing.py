"""Jobs that analyse cell degradation and lifetime."""

from pyspark.sql import DataFrame, SparkSession

from fadeline.analytics import chains, curves, degradation, health
from fadeline.sources.tables import Tables


def capacity_fade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every cell's degradation curve: discharge capacity by cycle.

    A cycle's capacity is the maximum over its discharge samples. No smoothing or quality filters
    are applied, and cycles without a discharge are omitted.
    """
    return curves.capacity_fade(Tables(spark, data_dir).samples())


def stitched_capacity_fade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each physical cell's degradation curve across test interruptions.

    `root_cell_id` identifies the physical cell and `age_cycles` is cumulative across its records.
    All cycles are returned; those flagged `on_main_path` form one curve per physical cell.
    """
    tables = Tables(spark, data_dir)
    return chains.compute_chained_capacity_fade(tables.samples(), tables.catalogue())


def capacity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each capacity curve and flag outliers.

    `smoothed` is a seven-cycle rolling median, and an outlier deviates from it by more than 5 %.
    This substitutes for a capacity quality check in datasets that have none.
    """
    return degradation.smooth_capacity(Tables(spark, data_dir).samples())


def fade_knee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each cell's knee point, the cycle at which capacity fade accelerates.

    The knee is where the smoothed curve is furthest above the chord between its endpoints. At
    least ten cycles are required, and a curve that never rises above the chord has no knee.
    """
    return degradation.fade_knee(capacity_outliers(spark, data_dir))


def state_of_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cycle's state of health and capacity retention.

    `soh` is the fraction of rated capacity, `retention` is the fraction of initial capacity, and
    `equivalent_cycles` is the running sum of `soh`.
    """
    tables = Tables(spark, data_dir)
    return health.state_of_health(tables.samples(), tables.catalogue())


def cycle_life(
    spark: SparkSession, data_dir: str, end_soh: float = health.END_OF_LIFE_SOH
) -> DataFrame:
    """Find each cell's end-of-life cycle and identify censored cells that never reached it.

    End of life is where state of health falls to `end_soh` and never recovers. `first_below` also
    considers temporary drops.
    """
    tables = Tables(spark, data_dir)
    return health.cycle_life(
        health.compute_health_by_cycle(tables.samples(), tables.catalogue()), end_soh
    )


def fade_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute state-of-health percentiles by chemistry and cycle.

    The 10th, 50th and 90th percentiles are exact. Continuation records are excluded because their
    cycle numbers do not reflect the cell's age.
    """
    tables = Tables(spark, data_dir)
    original_cells = health.filter_original_cells(tables.catalogue())
    return health.compute_fade_bands(
        health.compute_health_by_cycle(tables.samples(), original_cells)
    )


def fade_rate_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fade rates by chemistry, chamber temperature and charge rate.

    A cell's fade rate is its state-of-health loss per cycle, estimated by linear regression.
    """
    tables = Tables(spark, data_dir)
    return health.compare_fade_rates(
        health.compute_health_by_cycle(tables.samples(), tables.catalogue())
    )


def survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each chemistry's Kaplan-Meier curve: the fraction of cells surviving by cycle.

    Tests that stopped early are treated as right-censored. Averaging only the completed tests
    would underestimate cycle life.
    """
    tables = Tables(spark, data_dir)
    original_cells = health.filter_original_cells(tables.catalogue())
    lifetimes = health.cycle_life(
        health.compute_health_by_cycle(tables.samples(), original_cells)
    )
    return health.survival_curve(lifetimes, original_cells)
