"""Block-wise operators give what a single pass over the whole group gives."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, nullif

from fadeline import session
from fadeline.operators import scans
from fadeline.operators.deliveries import split_by_arrival
from fadeline.operators.lookups import look_up
from fadeline.operators.quantiles import exact_quantiles
from fadeline.workspace import can_broadcast
from tests.support import frame, collect_sorted_tuples

SCHEMA = "cell int, position bigint, value double"


@pytest.fixture(scope="module")
def groups() -> dict[int, list[tuple]]:
    """One large group with holes and nulls, one with a single row and one with nulls only."""
    random = Random(0)
    positions = sorted(random.sample(range(-40, 160), 70))
    large = [
        (at, random.choice([None, float(random.randrange(-5, 9))])) for at in positions
    ]
    return {1: large, 2: [(7, 1.0)], 3: [(0, None), (50, None)]}


@pytest.fixture(scope="module")
def rows(groups):
    return frame(
        SCHEMA, [(cell, *row) for cell in groups for row in reversed(groups[cell])]
    )


@pytest.mark.parametrize("block_size", [1, 8, 1000])
def test_running_and_overall_folds(groups, rows, block_size):
    def folded(part):
        known = [value for _, value in part if value is not None]
        return (sum(known), max(known), known[0], known[-1]) if known else (None,) * 4

    kinds = (scans.total, scans.largest, scans.earliest, scans.latest)
    running = {f"running_{kind.__name__}": kind(col("value")) for kind in kinds}
    overall = {f"overall_{kind.__name__}": kind(col("value")) for kind in kinds}
    blocked = scans.in_blocks(rows, "position", block_size)
    scanned = scans.scan(blocked, ["cell"], "position", running, overall)
    assert collect_sorted_tuples(scanned, "cell", "position", *running, *overall) == [
        (cell, at, *folded(group[: place + 1]), *folded(group))
        for cell, group in groups.items()
        for place, (at, _) in enumerate(group)
    ]


@pytest.mark.parametrize(
    "block_size, before, after", [(1, 3, 3), (8, 5, 0), (1000, 0, 2)]
)
def test_neighbours_reach_across_sparse_blocks(groups, rows, block_size, before, after):
    found = scans.with_neighbours(rows, ["cell"], "position", block_size, before, after)
    assert collect_sorted_tuples(found, "cell", "position", "neighbours") == [
        (cell, at, group[max(0, place - before) : place + after + 1])
        for cell, group in groups.items()
        for place, (at, _) in enumerate(group)
    ]


@pytest.mark.parametrize("bin_width", [0.5, 100])
def test_exact_quantiles_with_ties_and_a_null_group(groups, rows, bin_width):
    shares = {"low": 0.0, "middle": 0.37, "high": 1.0}
    nulled = rows.withColumn("cell", nullif("cell", lit(1)))
    large, single = collect_sorted_tuples(
        exact_quantiles(nulled, ["cell"], "value", shares, bin_width)
    )
    values = [value for _, value in groups[1] if value is not None]
    assert large == pytest.approx(
        (None, len(values), *np.quantile(values, [*shares.values()]))
    )
    assert single == (2, 1, 1.0, 1.0, 1.0)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_a_salted_lookup_equals_a_plain_join(spark, rows, how):
    names = frame(
        "cell int, name string", [(1, "large"), (3, None), (4, "without rows")]
    )
    assert can_broadcast(names)
    with session.defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "10b"}):
        assert not can_broadcast(names)
        salted = collect_sorted_tuples(
            look_up(rows, names, how, "cell", "position", block_size=8)
        )
    assert salted == collect_sorted_tuples(rows.join(names, "cell", how))


def test_deliveries_are_ordered_and_complete(rows):
    parts = [
        collect_sorted_tuples(part, "position")
        for part in split_by_arrival(rows, "position", 3)
    ]
    assert all(parts)
    assert sum(parts, []) == collect_sorted_tuples(rows, "position")
