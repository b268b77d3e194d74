"""Boundary tests for the cycle quality checks."""

from random import Random

import pytest
from pyspark.sql.functions import collect_list, sort_array

from fadeline import session
from fadeline.datasets import control
from fadeline.operators import gates
from fadeline.operators.drift import trace_drift
from fadeline.schema import CELL
from tests.support import frame, create_single_cell_df, collect_sorted_tuples


def collect_retained_cycles(samples, *checks):
    """Return the retained cycle numbers, asserting that per-cycle and per-sample filters agree."""
    steps_df = gates.with_steps(samples, CELL)
    valid_cycles = gates.judge(gates.measure_cycles(steps_df, CELL), checks).filter(
        "keep"
    )
    sample_counts = (
        gates.filter_valid_cycles(steps_df, CELL, checks)
        .groupBy("cycle_number")
        .count()
    )
    expected = collect_sorted_tuples(valid_cycles, "cycle_number", "n_samples")
    assert collect_sorted_tuples(sample_counts) == expected
    return [cycle_number for cycle_number, _ in expected]


def create_capacity_df(*cells):
    rows = [
        (cell, *cycle)
        for cell, values in enumerate(cells)
        for cycle in enumerate(values, 1)
    ]
    return frame("file_id bigint, cycle_number int, capacity double", rows[::-1])


def test_gap_limit_is_exclusive_and_uses_signed_deltas():
    cycles = ([0, 599], [0, 600], [0], [0, 500, 1000, 0, 10], [0, None, 10])
    samples = create_single_cell_df(
        "charge_stage time", *[[(1, time) for time in cycle] for cycle in cycles]
    )
    assert collect_retained_cycles(samples, gates.continuous()) == [1, 4]


def test_accepts_four_stage_runs_in_any_order():
    cycles = ([1, 1, 2, 3, 4], [1, 3, 1, 3], [2, 1, 2, 3, 4], [1, 2, 3])
    samples = create_single_cell_df(
        "charge_stage time", *[[(stage, 0) for stage in cycle] for cycle in cycles]
    )
    assert collect_retained_cycles(samples, gates.stage_runs()) == [1, 2]


def test_cycle_must_pass_all_quality_checks():
    cycles = ([(1, 0), (3, 1)], [(1, 0), (2, 1)], [(1, 0), (3, 700)], [(3, 0), (1, 1)])
    samples = create_single_cell_df("charge_stage time", *cycles)
    assert collect_retained_cycles(
        samples, gates.charged_and_discharged(), gates.continuous()
    ) == [1, 4]


def test_selects_capacity_rule_by_folder_name():
    capacities = [2.499, 2.5, 3.5, 3.501, None]
    folders = [
        "Dataset_1_NCA_battery",
        "Dataset_2_NCM_battery_2",
        "Dataset_3_NCM_NCA_battery",
    ]
    files = frame(
        "file_id bigint, file_path string", enumerate([*folders, folders[0].lower()])
    )
    validated = control.validate_capacities(
        create_capacity_df(*[capacities] * 5), files
    )
    valid_groups = validated.filter("capacity_ok").groupBy("file_id", "rule")
    cycles_by_file = collect_sorted_tuples(
        valid_groups.agg(sort_array(collect_list("cycle_number")))
    )
    assert [row[1:] for row in cycles_by_file] == [
        ("range", [2, 3]),
        ("floor", [2, 3, 4]),
        ("drift", [1, 2]),
        ("any", [1, 2, 3, 4]),
        ("any", [1, 2, 3, 4]),
    ]


@pytest.mark.parametrize("rows_per_batch", ["2", "10000"])
def test_drift_check_compares_against_last_accepted_cycle(spark, rows_per_batch):
    cases = {
        (2.4, 2.395, 2.3, 2.38, 2.6, 1.6, 2.355): [1, 2, 4, 7],
        # The first capacity is the baseline even when it is out of range.
        (2.535, 2.5, 2.5, 2.5, 2.5): [4, 5],
        # Floats are not rounded, so equal decimal deltas can fall on either side of the threshold.
        (2.5, 2.49): [1, 2],
        (2.0, 1.99): [1],
    }
    with session.defaults(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": rows_per_batch}
    ):
        trace = trace_drift(create_capacity_df(*cases), "file_id")
        accepted = collect_sorted_tuples(
            trace.filter("accepted"), "file_id", "cycle_number"
        )
    assert accepted == [
        (cell, n) for cell, cycles in enumerate(cases.values()) for n in cycles
    ]


@pytest.mark.parametrize("block_size", [10, 40])
def test_blockwise_drift_trace_matches_single_pass(block_size):
    # Cover slow recovery from an initial outlier, noise, a long out-of-range run and a step change.
    rng = Random(0)
    levels = [2.7] + [2.4] * 150 + [1.0] * 130 + [2.2] * 60 + [2.0] * 60
    capacity_df = create_capacity_df(
        [level + rng.gauss(0, 0.008) for level in levels], [9.0] * 50, [2.0]
    )
    expected = collect_sorted_tuples(trace_drift(capacity_df, "file_id"))
    assert (
        collect_sorted_tuples(
            trace_drift(capacity_df, "file_id", block_size=block_size)
        )
        == expected
    )
