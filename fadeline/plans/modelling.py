"""Jobs that fit models to the archive. Predictors are evaluated on the cells marked `holdout`."""

from pyspark.sql import DataFrame, SparkSession

from fadeline.analytics.degradation import smooth_capacity
from fadeline.analytics.health import compute_health_by_cycle
from fadeline.models import anomalies, diagnosis, fade_law, patterns, prognosis
from fadeline.sources.tables import Tables


def estimate_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model to estimate state of health using only a cycle's charge and rest voltages.

    Returns every cycle of the holdout cells with its actual and estimated health. Capacities and
    the cycle number are excluded from the features.
    """
    tables = Tables(spark, data_dir)
    return diagnosis.estimate_health(tables.samples(), tables.catalogue())


def predict_cycle_life(
    spark: SparkSession, data_dir: str, early: int = 10
) -> DataFrame:
    """Train a model to predict a cell's cycle life from its early cycles.

    Returns the holdout cells that lasted beyond those cycles, with the actual cycle life if known.
    """
    tables = Tables(spark, data_dir)
    return prognosis.predict_cycle_life(tables.samples(), tables.catalogue(), early)


def predict_remaining_life(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model to predict the remaining useful life, in cycles, at every cycle.

    Returns the cycles of the holdout cells before their end of life. Each prediction uses only the
    history up to that cycle.
    """
    tables = Tables(spark, data_dir)
    return prognosis.predict_remaining_life(tables.samples(), tables.catalogue())


def forecast_health(spark: SparkSession, data_dir: str, horizon: int = 10) -> DataFrame:
    """Train a model to forecast a cell's state of health `horizon` cycles ahead from its history.

    Returns every cycle of the holdout cells with the forecast and, if the test ran long enough,
    the actual health at the horizon.
    """
    tables = Tables(spark, data_dir)
    return prognosis.forecast_health(tables.samples(), tables.catalogue(), horizon)


def fit_fade_law(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power law to each cell's capacity loss.

    Returns the initial capacity, the loss at the last cycle, the exponent and the fit error. An
    exponent above 1 indicates accelerating fade.
    """
    return fade_law.fit_fade_law(smooth_capacity(Tables(spark, data_dir).samples()))


def similar_cells(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find each cell's `k` nearest neighbours by early degradation.

    Cells are compared by their health at cycles 2, 4, 6, 8 and 10. Neighbours with longer histories
    indicate how a newer cell may degrade.
    """
    tables = Tables(spark, data_dir)
    return patterns.similar_cells(
        compute_health_by_cycle(tables.samples(), tables.catalogue()), k
    )


def cluster_fade_shapes(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Cluster cells into degradation patterns by the shape of their capacity curves.

    The features are the smoothed capacity after each quarter of the cell's history, relative to the
    initial capacity.
    """
    return patterns.cluster_fade_shapes(
        smooth_capacity(Tables(spark, data_dir).samples()), k
    )


def voltage_curve_components(
    spark: SparkSession, data_dir: str, k: int = 3
) -> DataFrame:
    """Run principal component analysis (PCA) on the cycles' voltage curves.

    Returns the mean curve and the principal components at each point of the resampled cycles.
    """
    return patterns.voltage_components(Tables(spark, data_dir).samples(), k)


def score_abnormal_cycles(
    spark: SparkSession, data_dir: str, threshold: float = 6.0
) -> DataFrame:
    """Detect and rank anomalies among the cycles that passed the quality gates.

    Returns each complete, uninterrupted cycle with its anomaly score, rank and most anomalous
    indicator. Cycles beyond `threshold` robust standard deviations are flagged as `abnormal`.
    """
    tables = Tables(spark, data_dir)
    return anomalies.score_cycles(tables.samples(), tables.catalogue(), threshold)
