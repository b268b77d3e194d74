"""Check that the predictors beat naive baselines on holdout cells without data leakage."""

import pytest
from pyspark.sql.functions import col, expr, when

from fadeline.models import diagnosis, prognosis, regression
from fadeline.plans import modelling, sql
from fadeline.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    frame,
    run_sql,
    collect_sorted_tuples,
    collect_column,
)


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def training(large_dir):
    health_sql = sql.statement("state_of_health")
    cycle_life_sql = sql.statement("cycle_life")
    query = f"""
        SELECT *, life_cycles - cycle_number AS remaining
        FROM ({health_sql}) JOIN ({cycle_life_sql}) USING (cell_id) JOIN archive_cells USING (cell_id)
        WHERE holdout IS NOT TRUE
    """
    return run_sql(query, large_dir).to_pandas()


def compute_relative_mae(actual, predicted, baseline) -> float:
    assert predicted.notna().all()
    return (predicted - actual).abs().mean() / (baseline - actual).abs().mean()


def test_health_estimates_beat_baseline(spark, large_dir, training):
    predictions = modelling.estimate_health(spark, large_dir).toPandas()
    assert (
        compute_relative_mae(
            predictions.soh, predictions.predicted_soh, training.soh.median()
        )
        < 0.25
    )


def test_health_forecasts_beat_baseline(spark, large_dir):
    predictions = modelling.forecast_health(spark, large_dir).toPandas()
    assert (
        compute_relative_mae(
            predictions.future_soh, predictions.predicted_soh, predictions.soh
        )
        < 0.4
    )


def test_remaining_life_predictions_beat_baseline(spark, large_dir, training):
    predictions = modelling.predict_remaining_life(spark, large_dir).toPandas()
    baseline = training.remaining[training.remaining > 0].median()
    assert (
        compute_relative_mae(
            predictions.remaining_cycles, predictions.predicted_remaining, baseline
        )
        < 0.45
    )


def test_cycle_life_predictions_beat_baseline(spark, large_dir, training):
    predictions = modelling.predict_cycle_life(spark, large_dir).toPandas()
    cycle_lives = (
        training[training.continues_cell_id.isna()]
        .groupby("cell_id")
        .life_cycles.first()
    )
    assert (
        compute_relative_mae(
            predictions.life_cycles,
            predictions.predicted_life,
            cycle_lives[cycle_lives > 10].median(),
        )
        < 0.75
    )


@pytest.mark.parametrize(
    "predict, hidden",
    [
        (diagnosis.estimate_health, "charge_stage NOT IN (1, 2)"),
        (prognosis.forecast_health, "cycle_number > 10"),
        (prognosis.predict_remaining_life, "cycle_number > 10"),
        (prognosis.predict_cycle_life, "cycle_number > 10"),
    ],
)
def test_hidden_holdout_data_does_not_leak_into_predictions(
    spark, data_root, predict, hidden
):
    tables = Tables(spark, str(data_root / "sf0.01"))
    samples = tables.samples()
    catalogue = tables.catalogue()
    holdout_ids = [
        cell_id
        for (cell_id,) in collect_sorted_tuples(catalogue.where("holdout"), "cell_id")
    ]
    factor = when(col("cell_id").isin(holdout_ids) & expr(hidden), 0.97).otherwise(1.0)
    perturbed_df = samples.withColumns(
        {name: factor * col(name) for name in ("capacity", "voltage")}
    )

    def predict_early_cycles(samples_df):
        predictions = predict(samples_df, catalogue)
        if "cycle_number" in predictions.columns:
            predictions = predictions.where("cycle_number <= 10")
        return predictions.drop("soh", "future_soh", "remaining_cycles", "life_cycles")

    assert_same_rows(
        predict_early_cycles(perturbed_df.repartition(3)), predict_early_cycles(samples)
    )


@pytest.mark.parametrize(
    "targets, expected",
    [([None, None], None), ([7.0, None], 7.0), ([7.0, 7.0], 7.0), ([6.0, 8.0], 7.0)],
)
def test_regression_handles_minimal_training_data(targets, expected):
    rows = [(n, False, None, float(n), target) for n, target in enumerate(targets)]
    schema = "cell_id int, holdout boolean, chemistry string, x double, y double"
    examples = frame(schema, [*rows, (2, True, "unseen", None, 100.0)])
    model = regression.fit(examples, ["x"], col("y"))
    predictions = collect_column(model.predict(examples), "prediction", order="cell_id")
    assert predictions[-1] == pytest.approx(expected)


def test_regression_fits_effect_per_chemistry_at_high_cardinality():
    rows = [
        (n, False, f"kind {n % 40:02}", float(n % 7), 10.0 * (n % 40))
        for n in range(1200)
    ]
    examples = frame(
        "cell_id int, holdout boolean, chemistry string, x double, y double", rows
    )
    predictions = regression.fit(examples, ["x"], col("y")).predict(examples).toPandas()
    effects = predictions.groupby("chemistry").prediction.mean()
    assert list(effects.diff()[33:]) == pytest.approx([10] * 7, abs=1)
