"""Ridge regression that is robust to missing features and outliers in the target."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    equal_null,
    expr,
    greatest,
    isnull,
    lit,
    stddev_pop,
    struct,
    when,
    zeroifnull,
)

from fadeline import workspace
from fadeline.functions.numbers import all_not_null
from fadeline.operators.lookups import look_up

# Clip features to this many standard deviations to avoid extrapolating from outliers.
LIMIT = 4

# Each chemistry has its own effect. Up to this many are one-hot encoded and fit with the features;
# effects for rarer ones are estimated from the residuals and stored in an unbounded lookup table.
MAX_CHEMISTRY_TERMS = 32


class FeatureStats(NamedTuple):
    """Summary statistics for one feature in the training set."""

    name: str
    mean: float
    deviation: float
    n_known: int


@dataclass(frozen=True)
class FeatureEncoder:
    """Encodes features as standardised values, missing-value indicators and one-hot chemistries."""

    n_rows: int
    scales: Sequence[FeatureStats]
    chemistries: Sequence[str]

    def terms(self) -> list[Column]:
        """Return the model terms that were not constant in training. Terms are never null."""
        standardised = [
            expr(
                f"greatest(-{LIMIT}D, least({LIMIT}D, nvl((`{name}` - {mean}D) / {stddev}D, 0)))"
            )
            for name, mean, stddev, _ in self.scales
            if stddev
        ]
        flags = [
            isnull(stats.name)
            for stats in self.scales
            if 0 < stats.n_known < self.n_rows
        ]
        flags += [
            equal_null("chemistry", lit(chemistry)) for chemistry in self.chemistries
        ]
        return standardised + [flag.cast("double") for flag in flags]


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model that can score any DataFrame with the same feature columns."""

    encoding: FeatureEncoder
    intercept: float | None
    weights: Sequence[float] = ()
    rare_effects: DataFrame | None = None

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a `prediction` column, which is null only if the training set was empty."""
        weighted_terms = [
            term * weight for term, weight in zip(self.encoding.terms(), self.weights)
        ]
        prediction = sum(weighted_terms, lit(self.intercept).cast("double"))
        if self.rare_effects is None:
            return df.withColumn("prediction", prediction)
        df = look_up(df, self.rare_effects, "left", "chemistry", "cell_id")
        return df.withColumn("prediction", prediction + zeroifnull("effect")).drop(
            "effect"
        )


def fit(
    examples: DataFrame, feature_cols: Sequence[str], target: Column
) -> LinearModel:
    """Fit a linear model on the non-holdout examples with a non-null `target`.

    The least-squares fit is followed by one refit weighted by inverse absolute residual, which
    moves it towards least absolute deviations. Both are solved exactly from the normal equations, so
    the model is independent of row order and partitioning. `examples` is scanned several times.
    """
    train_df = (
        examples.withColumn("label", target)
        .filter(~col("holdout"))
        .filter(all_not_null("label"))
    )
    label_stats, *feature_stats = _compute_feature_stats(
        train_df, ["label", *feature_cols]
    )
    encoder = FeatureEncoder(
        label_stats.n_known,
        feature_stats,
        _common_chemistries(train_df, label_stats.n_known),
    )
    terms = encoder.terms()
    if not terms or not label_stats.deviation:
        return LinearModel(encoder, label_stats.mean)

    encoded = train_df.select("label", array_to_vector(array(*terms)).alias("features"))
    # Regularisation equivalent to one row stabilises small datasets and vanishes for large ones.
    ridge = LinearRegression(
        solver="normal", regParam=label_stats.deviation / label_stats.n_known
    )
    residual = F.abs(col("label") - col("prediction")) / label_stats.deviation
    weighted = ridge.fit(encoded).transform(encoded)
    weighted = weighted.select(
        "label", "features", (1 / greatest(residual, lit(0.1))).alias("w")
    )
    refit = ridge.setWeightCol("w").fit(weighted)
    model = LinearModel(encoder, refit.intercept, refit.coefficients.toArray().tolist())
    if len(encoder.chemistries) < MAX_CHEMISTRY_TERMS:
        return model
    rare_predictions = model.predict(
        train_df.filter(~col("chemistry").isin(*encoder.chemistries))
    )
    effect = expr("sum(label - prediction) / (count(*) + 1)")
    effects = rare_predictions.groupBy("chemistry").agg(effect.alias("effect"))
    return replace(model, rare_effects=workspace.materialize_table(effects))


def _compute_feature_stats(
    df: DataFrame, col_names: Sequence[str]
) -> list[FeatureStats]:
    def stddev(name: str) -> Column:
        # Floating-point error can give a constant column a tiny non-zero standard deviation.
        return when(F.max(name) > F.min(name), stddev_pop(name)).otherwise(0.0)

    summaries = [struct(avg(name), stddev(name), count(name)) for name in col_names]
    return [
        FeatureStats(name, *summary)
        for name, summary in zip(col_names, df.agg(*summaries).first())
    ]


def _common_chemistries(train_df: DataFrame, n_rows: int) -> list[str]:
    counts = train_df.filter(all_not_null("chemistry")).groupBy("chemistry").count()
    ranked = counts.filter(col("count") < n_rows).orderBy(desc("count"), "chemistry")
    return [row.chemistry for row in ranked.take(MAX_CHEMISTRY_TERMS)]
