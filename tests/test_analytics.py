"""Tests for analytics with no plain SQL equivalent, checked against brute-force results."""

from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from fadeline.analytics import chains, curves, holdings, quality
from fadeline.functions.warping import dtw_distance
from fadeline.plans import archive, cycles
from fadeline.schema import SchemaError
from fadeline.sources.tables import Tables
from tests.support import (
    make_arrow_table,
    frame,
    table,
    collect_sorted_tuples,
    collect_column,
)


@pytest.fixture(scope="module")
def tables(spark, data_root) -> Tables:
    return Tables(spark, str(data_root / "sf0.1"))


@pytest.fixture(scope="module")
def readings(tables):
    return tables.samples().join(tables.catalogue(), "cell_id").toArrow().to_pandas()


def reference_dtw_distance(left, right) -> float:
    cost = np.full((len(left) + 1, len(right) + 1), np.inf)
    cost[0, 0] = 0
    for i, j in np.ndindex(len(left), len(right)):
        min_prev_cost = min(cost[i, j], cost[i, j + 1], cost[i + 1, j])
        cost[i + 1, j + 1] = abs(left[i] - right[j]) + min_prev_cost
    return cost[-1, -1]


def test_dtw_distance_matches_reference_for_varying_lengths():
    rng, lengths = Random(0), (1, 2, 3, 8, 31)
    pairs = [
        [[rng.random() for _ in range(n)] for n in ns]
        for ns in product(lengths, lengths)
    ]
    rows = [(pair_id, *pair) for pair_id, pair in enumerate(pairs)]
    pairs_df = frame("n int, a array<double>, b array<double>", rows).coalesce(2)
    actual = collect_column(
        pairs_df.withColumn("d", dtw_distance(col("a"), col("b"))), "d", "n"
    )
    assert actual == [reference_dtw_distance(*pair) for pair in pairs]


def test_dtw_distance_uses_first_curve_of_each_cell_as_baseline(spark, awkward_dir):
    samples = Tables(spark, awkward_dir).samples()
    baselines = {}
    expected = []
    for cell_id, cycle, _, voltages, _ in collect_sorted_tuples(
        curves.discharge_curves(samples)
    ):
        first_cycle, first_voltages = baselines.setdefault(cell_id, (cycle, voltages))
        expected.append(
            (
                cell_id,
                cycle,
                first_cycle,
                reference_dtw_distance(voltages, first_voltages),
            )
        )
    assert (
        collect_sorted_tuples(cycles.curve_warping_distance(spark, awkward_dir))
        == expected
    )


def test_reports_cells_missing_requested_cycle(spark, awkward_dir, tmp_path):
    included_cells = (
        cycles.cycle_curve(spark, awkward_dir, str(tmp_path))
        .select("cell_id")
        .distinct()
    )
    missing_cells = collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "cells_lacking_cycle")), "cell_id"
    )
    all_cells = Tables(spark, awkward_dir).samples().select("cell_id").distinct()
    assert missing_cells and sorted(
        missing_cells + collect_sorted_tuples(included_cells)
    ) == collect_sorted_tuples(all_cells)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, tables, readings
):
    estimates = collect_sorted_tuples(
        archive.approx_signal_quantiles(spark, tables.folder)
    )
    groups = readings.groupby(["dataset", "charge_stage"])[
        ["voltage", "current", "temperature"]
    ]
    assert len(estimates) == 5 * (groups.count() > 0).to_numpy().sum()
    for dataset, stage, signal, percentile, n, estimate in estimates:
        values = groups.get_group((dataset, stage))[signal].dropna()
        min_rank = (values < estimate).sum() + 1
        max_rank = (values <= estimate).sum()
        tolerance = 0.001 * n + 1
        assert n == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= percentile * n / 100 <= max_rank + tolerance


def test_thermal_exposure_approximates_exact_counts(tables, readings):
    binned = readings.dropna(subset="temperature").assign(
        band=lambda pdf: pdf.temperature // 5 * 5
    )
    groups = dict(list(binned.groupby(["dataset", "band"])))
    groups |= {(None, band): group for band, group in binned.groupby("band")}
    estimates = collect_sorted_tuples(
        holdings.estimate_thermal_exposure(tables.samples(), tables.catalogue())
    )
    assert {row[:2] for row in estimates} == set(groups)
    for dataset, band, n_samples, n_cells, n_cycles in estimates:
        group = groups[dataset, band]
        assert n_samples == len(group)
        assert n_cells == pytest.approx(group.cell_id.nunique(), rel=0.05, abs=2)
        exact_cycles = group.groupby(["cell_id", "cycle_number"]).ngroups
        assert n_cycles == pytest.approx(exact_cycles, rel=0.05, abs=2)


def test_cycle_sampling_is_uniform_and_deterministic():
    # 300 batches have ten cycles each, with skewed sample counts. The last batch has only two.
    sizes = [(cell, n, 1 + 20 * (n == 0)) for cell in range(300) for n in range(10)]
    rows = [
        (cell, n)
        for cell, n, size in [*sizes, (300, 1, 1), (300, 2, 1)]
        for _ in range(size)
    ]
    samples = frame("cell_id bigint, cycle_number int", rows)
    catalogue = table("archive_cells", [(cell, "d", str(cell)) for cell in range(301)])

    sampled = collect_sorted_tuples(quality.sample_cycles(samples, catalogue))
    assert Counter(row[2] for row in sampled) == {
        1: 301,
        2: 301,
        3: 300,
        4: 300,
        5: 300,
    }
    assert all(
        115 < count < 185 for count in Counter(row[4] for row in sampled).values()
    )
    assert {row[5:] for row in sampled} == {(21, 10), (1, 10), (1, 2)}
    assert sampled == collect_sorted_tuples(
        quality.sample_cycles(samples.repartition(7), catalogue)
    )
    assert sampled != collect_sorted_tuples(
        quality.sample_cycles(samples, catalogue, seed=1)
    )


def test_resolves_long_continuation_chain_to_root():
    links = [(n, n - 1 if n else None) for n in range(70)] + [(100, 101), (101, 100)]
    catalogue = frame("cell_id bigint, continues_cell_id bigint", links)
    samples = frame("cell_id bigint, cycle_number int", [(n, 10) for n in range(70)])
    assert collect_sorted_tuples(
        chains.resolve_continuation_chains(samples, catalogue)
    ) == [
        *[(n, 0, n, 10 * n, 10 * n + 10) for n in range(70)],
        *[(n, None, None, None, None) for n in (100, 101)],
    ]


def test_validation_raises_on_schema_mismatch(spark, tmp_path):
    pq.write_table(
        make_arrow_table("cell_id string", [("a",)]),
        tmp_path / "archive_samples.parquet",
    )
    with pytest.raises(
        SchemaError, match="cell_id should be bigint but is string.*time_s.*absent"
    ):
        archive.validate_unified_samples(spark, str(tmp_path))
