"""What a cell's history so far says about its future: health ahead and end of life."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    exp,
    get,
    greatest,
    least,
    lit,
    log,
    max_by,
    shiftright,
    size,
    sort_array,
    transform,
    try_divide,
    try_subtract,
)

from fadeline import workspace
from fadeline.analytics.health import (
    END_OF_LIFE_SOH,
    cycle_life,
    compute_health_by_cycle,
    filter_original_cells,
)
from fadeline.functions import vectors
from fadeline.functions.numbers import clip
from fadeline.models import regression
from fadeline.operators import scans
from fadeline.operators.lookups import look_up
from fadeline.schema import CELL, CYCLE
from fadeline.sources.tables import CONDITION_COLUMNS

# How many of the latest cycles give the present level, the recent fade and the steady fade.
LEVEL_CYCLES = 5
RECENT_CYCLES = 8
STEADY_CYCLES = 20

# No cell loses more health than this in one cycle; steeper slopes come from faulty cycles.
MAX_FADE_RATE = 0.03


def trend_features(health: DataFrame) -> DataFrame:
    """Describe each cycle by its own and earlier health only, using medians to ignore spikes.

    `level` is the present health with noise removed. The fade rates are scaled by `trust`, which
    rises from 0 to 1 over a record's first ten cycles.
    """
    past = col("neighbours")
    cycle = col("cycle_number")
    steady = col("steady")
    recent = col("recent")
    trust = col("trust")

    def carried_forward(point: Column) -> Column:
        return point["soh"] - coalesce(steady, lit(0.0)) * (
            cycle - point["cycle_number"]
        )

    rows = health.select(*CYCLE, "soh")
    trends = (
        scans.with_neighbours(
            rows, CELL, "cycle_number", scans.CYCLES_PER_BLOCK, STEADY_CYCLES - 1
        )
        .withColumn("lately", vectors.tail(past, RECENT_CYCLES))
        .withColumns(
            {"steady": _sorted_rates(past), "recent": _sorted_rates(col("lately"))}
        )
        .withColumns(
            {
                "steady": _clipped_median_rate(steady),
                "recent": _clipped_median_rate(recent),
            }
        )
        .withColumn(
            "level",
            sort_array(transform(vectors.tail(past, LEVEL_CYCLES), carried_forward)),
        )
        .withColumn("level", vectors.sorted_median(col("level")))
        .withColumn("trust", least(size(past) / 10, lit(1.0)) ** 2)
    )
    margin = greatest(col("level") - END_OF_LIFE_SOH, lit(0.0))
    return trends.select(
        *CYCLE,
        "soh",
        "level",
        "trust",
        (steady * trust).alias("steady_fade"),
        (recent * trust).alias("recent_fade"),
        (steady * trust * (1 - col("level"))).alias("fade_by_wear"),
        # The small offsets keep the logarithms finite for flat curves and worn-out cells.
        (log(steady + 0.0005) * trust).alias("log_steady_fade"),
        (log(recent + 0.0005) * trust).alias("log_recent_fade"),
        log(margin + 0.005).alias("log_margin"),
        log(greatest(cycle, lit(1))).alias("log_age"),
    )


def forecast_health(
    samples: DataFrame, catalogue: DataFrame, horizon: int = 10
) -> DataFrame:
    """Forecast the health `horizon` cycles ahead, at every cycle of the held-out cells."""
    health = _materialize_health(samples, catalogue)
    future = health.select(
        *CELL,
        try_subtract("cycle_number", lit(horizon)).alias("cycle_number"),
        col("soh").alias("future_soh"),
    )
    examples = _build_examples(
        trend_features(health).join(future, list(CYCLE), "left"), catalogue
    )

    features = [
        "level",
        "trust",
        "steady_fade",
        "recent_fade",
        "fade_by_wear",
        "log_age",
    ]
    reach = MAX_FADE_RATE * horizon
    change = clip(col("future_soh") - col("level"), -reach, reach)
    model = regression.fit(examples, [*features, *CONDITION_COLUMNS], change)
    forecast = (col("level") + col("prediction")).alias("predicted_soh")
    return model.predict(examples.filter("holdout")).select(
        *CYCLE, "soh", "future_soh", forecast
    )


def predict_remaining_life(samples: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Predict the cycles left until end of life, at every earlier cycle of the held-out cells.

    What is left is roughly margin over fade rate, so the model works in logarithms.
    """
    health = _materialize_health(samples, catalogue)
    remaining = col("remaining_cycles")
    in_service = (
        trend_features(health)
        .transform(look_up, cycle_life(health).select(*CELL, "life_cycles"))
        .withColumn("remaining_cycles", col("life_cycles") - col("cycle_number"))
        .filter(remaining.isNull() | (remaining > 0))
    )
    examples = _build_examples(in_service, catalogue)

    features = [
        "level",
        "trust",
        "log_margin",
        "log_steady_fade",
        "log_recent_fade",
        "log_age",
    ]
    model = regression.fit(examples, [*features, *CONDITION_COLUMNS], log(remaining))
    predicted = exp(col("prediction")).alias("predicted_remaining")
    return model.predict(examples.filter("holdout")).select(
        *CYCLE, remaining, predicted
    )


def predict_cycle_life(
    samples: DataFrame, catalogue: DataFrame, early: int = 10
) -> DataFrame:
    """Predict the whole life of each held-out cell from its first `early` cycles."""
    originals = filter_original_cells(catalogue)
    health = _materialize_health(samples, originals)
    features = ["log_margin", "log_steady_fade"]
    outset = (
        trend_features(health.filter(col("cycle_number") <= early))
        .groupBy(*CELL)
        .agg(*[max_by(name, "cycle_number").alias(name) for name in features])
    )
    life = col("life_cycles")
    undecided = cycle_life(health).filter(life.isNull() | (life > early))
    described = undecided.join(outset, list(CELL), "left").join(originals, list(CELL))
    examples = workspace.materialize(described)

    model = regression.fit(examples, [*features, *CONDITION_COLUMNS], log(life))
    predicted = exp(col("prediction")).alias("predicted_life")
    return model.predict(examples.filter("holdout")).select(*CELL, life, predicted)


def _materialize_health(samples: DataFrame, catalogue: DataFrame) -> DataFrame:
    return workspace.materialize(
        compute_health_by_cycle(samples, catalogue).select(*CYCLE, "soh")
    )


def _build_examples(rows: DataFrame, catalogue: DataFrame) -> DataFrame:
    attributes = catalogue.select(*CELL, "chemistry", *CONDITION_COLUMNS, "holdout")
    return workspace.materialize(look_up(rows, attributes))


def _sorted_rates(points: Column) -> Column:
    """Health lost per cycle between each point and the one half the window later."""
    half = shiftright(size(points), 1)

    def rate(point: Column, index: Column) -> Column:
        later = get(points, index + half)
        cycles = later["cycle_number"].cast("double") - point["cycle_number"]
        return try_divide(point["soh"] - later["soh"], cycles)

    return sort_array(array_compact(transform(points, rate)))


def _clipped_median_rate(sorted_rates: Column) -> Column:
    return clip(vectors.sorted_median(sorted_rates), 0.0, MAX_FADE_RATE)
