"""State-of-health (SOH) estimation using only charging data available to a device in the field."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, max_by, min_by, when

from fadeline import workspace
from fadeline.analytics.cleaning import is_plausible
from fadeline.analytics.health import compute_health_by_cycle
from fadeline.functions.clocks import SECONDS_PER_HOUR
from fadeline.functions.numbers import clip, ratio_if_positive
from fadeline.models import regression
from fadeline.operators.gates import INTERRUPTION_S
from fadeline.operators.timebase import time_step
from fadeline.operators.windows import cycle_window, unbounded_frame
from fadeline.schema import CELL, CHARGE, CYCLE, REST_AFTER_CHARGE
from fadeline.sources.tables import CONDITION_COLUMNS

# Readings within this tolerance of the peak charge voltage are in the constant-voltage (CV) phase.
HOLD_TOLERANCE_V = 0.005


def charge_signature(samples: DataFrame) -> DataFrame:
    """Extract time, voltage and temperature features from each charge and the following rest."""
    window = cycle_window(CELL)
    sample_idx = col("sample_idx")
    step = col("step_s")
    cv_sample_idx = when(col("voltage") >= col("top") - HOLD_TOLERANCE_V, sample_idx)

    def duration_hours(in_phase: Column) -> Column:
        # Replace pauses and clock jumps with the phase's mean time step.
        mean_step = avg(when(in_phase & (step >= 0) & (step < INTERRUPTION_S), step))
        return mean_step * count(when(in_phase, step)) / SECONDS_PER_HOUR

    return (
        samples.filter(col("charge_stage").isin(CHARGE, REST_AFTER_CHARGE))
        .filter(is_plausible("voltage") & col("time").isNotNull())
        .withColumns(
            {
                "step_s": time_step(window),
                "top": F.max("voltage").over(unbounded_frame(window)),
            }
        )
        .withColumn("hold_from", F.min(cv_sample_idx).over(unbounded_frame(window)))
        .withColumn("hold_to", F.max(cv_sample_idx).over(unbounded_frame(window)))
        .groupBy(*CYCLE)
        .agg(
            duration_hours(sample_idx <= col("hold_from")).alias("ramp_h"),
            duration_hours(
                sample_idx.between(col("hold_from") + 1, col("hold_to"))
            ).alias("hold_h"),
            min_by("voltage", sample_idx).alias("start_voltage"),
            (F.max("voltage") - max_by("voltage", sample_idx)).alias("relaxation_v"),
            avg(when(is_plausible("temperature"), col("temperature"))).alias("heat"),
        )
    )


def estimate_health(samples: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Estimate SOH from charge features for every cycle of the holdout cells."""
    cc_hours = col("ramp_h")
    cv_hours = col("hold_h")
    c_rate = col("charge_rate")
    # Hours multiplied by C-rate gives charge as a fraction of rated capacity.
    derived_features = {
        "ramp_charge": clip(cc_hours * c_rate, 0.0, 1.5),
        "hold_charge": clip(cv_hours * c_rate, 0.0, 3.0),
        "hold_share": ratio_if_positive(cv_hours, cc_hours + cv_hours),
    }
    feature_cols = [
        *derived_features,
        "start_voltage",
        "relaxation_v",
        "heat",
        *CONDITION_COLUMNS,
    ]
    examples = workspace.materialize(
        compute_health_by_cycle(samples, catalogue)
        .join(charge_signature(samples), list(CYCLE), "left")
        .withColumns(derived_features)
        .select(*CYCLE, "soh", "holdout", "chemistry", *feature_cols)
    )
    model = regression.fit(examples, feature_cols, clip(col("soh"), 0.0, 1.5))
    predicted_soh = col("prediction").alias("predicted_soh")
    return model.predict(examples.filter("holdout")).select(
        *CYCLE, "soh", predicted_soh
    )
