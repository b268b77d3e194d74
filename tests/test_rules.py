"""Check stage, time and capacity rules against hand-computed examples."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit

from fadeline.functions.clocks import parse_stamp
from fadeline.functions.numbers import to_unified_unit
from fadeline.operators import capacity, stages, timebase
from fadeline.schema import CELL
from tests.support import NAN, frame, create_single_cell_df, collect_column


def collect_charge_stages(rule, columns, *cycles):
    return collect_column(
        rule(create_single_cell_df(columns, *cycles), CELL), "charge_stage"
    )


def test_status_text_maps_to_charge_unless_it_contains_discharge():
    statuses = ["CC charge", "Rest", "CC DISCHARGE_0", None, "DİSCHARGE"]
    assert collect_charge_stages(stages.from_status_text, "status_text", statuses) == [
        1,
        1,
        3,
        1,
        1,
    ]


def test_operation_type_maps_to_stage():
    assert collect_charge_stages(
        stages.from_operation_type, "type", ["charge", "discharge"]
    ) == [1, 3]


@pytest.mark.parametrize("block_size", [1, 3, 100])
def test_set_point_rest_stage_uses_last_activity_across_cycles_and_blocks(block_size):
    def assign_stages(samples, cell_keys):
        return stages.assign_stages_from_activity(
            samples, cell_keys, stages.set_point_activity(), block_size
        )

    first_cycle = [(0, 0), (500, None), (None, 4.2), (0, 0), (-500, 4.2), (0, 0)]
    second_cycle = [(1e-5, 0), (NAN, NAN), (500, 0)]
    assert collect_charge_stages(
        assign_stages, "control_ma control_v", first_cycle, second_cycle
    ) == [2, 1, 1, 2, 3, 4, 4, 4, 1]


def test_idle_current_forward_fills_stage_within_cycle_only():
    first_cycle = [0, 1, 0.01, -1, -0.01, None, 0.02, -1]
    assert collect_charge_stages(
        stages.from_current_fill, "current", first_cycle, [0]
    ) == [1, 1, 1, 3, 3, 3, 1, 3, 1]


def test_rest_stages_are_split_at_first_discharge():
    first_cycle = [0, 1, 0.001, -1, -0.001, 1, 0, None]
    labels = collect_charge_stages(
        stages.from_current_split, "current", first_cycle, [1, 0]
    )
    assert labels == [2, 1, 2, 3, 4, 1, 4, 0, 1, 2]


@pytest.mark.parametrize(
    "skip_missing, second", [(False, [None] * 3), (True, [None, 0, 5])]
)
def test_cycle_time_is_relative_to_first_row_not_minimum(skip_missing, second):
    samples = create_single_cell_df("time", [10, 5, 20], [None, 10, 15])
    rebased_df = timebase.since_cycle_start(samples, CELL, skip_missing)
    assert collect_column(rebased_df, "time") == [0, -5, 10, *second]


def test_monotonic_time_ignores_clock_resets():
    samples = create_single_cell_df("time", [None, 100, 130, None, 0, 20])
    assert collect_column(timebase.never_falling(samples, CELL), "time") == [
        None,
        0,
        30,
        None,
        30,
        50,
    ]


def test_daylight_saving_does_not_shift_timestamps():
    timestamps = ["2024-03-10,01:59:59", "2024-3-10,2:30:0", "2024-03-10,03:00:01"]
    samples = create_single_cell_df("status_text", timestamps).withColumn(
        "time", parse_stamp(col("status_text"))
    )
    assert collect_column(timebase.since_cycle_start(samples, CELL), "time") == [
        0,
        1801,
        3602,
    ]


def test_only_valid_timestamps_are_parsed():
    malformed = [
        "2023-02-29,00:00:00",
        "2024-13-01,00:00:00",
        "2024-01-01,24:00:00",
        "2024-01-01,00:00:60",
        "2024-01-01 00:00:00",
        "2024-01-01,00:00:00\n",
        "２０２４-01-01,00:00:00",
        "0000-01-01,00:00:00",
        None,
    ]
    df = frame("n int, text string", enumerate(["2024-2-29,23:59:9", *malformed]))
    parsed = collect_column(
        df.withColumn("at", parse_stamp(col("text"))), "at", order="n"
    )
    assert parsed == [datetime(2024, 2, 29, 23, 59, 9), *[None] * len(malformed)]


@pytest.mark.parametrize(
    "times, currents, expected",
    [
        ([0, 10, 30], [1.8, 3.6, -1.8], [0, 0.01, 0.02]),
        ([0, 10, 20, 30], [3.6, 3.6, None, 3.6], [0, 0.01, None, 0.02]),
        ([0, 100, 0, 100], [-1.8, -3.6, -1.8, -3.6], [0, 0.1, 0.05, 0.15]),
    ],
    ids=["own current", "missing current", "clock restarts"],
)
def test_coulomb_counting(times, currents, expected):
    samples = create_single_cell_df(
        "time current charge_stage", [(*row, 3) for row in zip(times, currents)]
    )
    capacity_df = capacity.from_current_integral(samples, CELL)
    assert collect_column(capacity_df, "capacity") == pytest.approx(expected)


def test_stage_counters_are_rebased_to_minimum_even_when_stage_recurs():
    rows = [(1, 0.25, 0), (1, 1, 0), (3, 1, 0.125), (3, 1, 0.875), (1, 1.25, 0.875)]
    samples = create_single_cell_df(
        "charge_stage charge_capacity discharge_capacity", rows
    )
    rebased_df = capacity.from_stage_counter(samples, CELL)
    assert collect_column(rebased_df, "capacity") == [0, 0.75, 0, 0.75, 1]


def test_missing_counters_are_treated_as_zero():
    samples = create_single_cell_df(
        "q_charge_mah q_discharge_mah", [(500, None), (NAN, 250), (None, None)]
    )
    assert collect_column(capacity.from_counter_sum(samples, CELL), "capacity") == [
        0.5,
        0.25,
        0,
    ]


def test_unknown_unit_raises_value_error():
    with pytest.raises(ValueError, match="unknown unit"):
        to_unified_unit(lit(1), "furlong")
