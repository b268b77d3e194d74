"""Tests for file discovery, dataset-specific conversion rules and custom dataset profiles."""

from datetime import datetime

import pandas as pd
import pytest

from fadeline.conversion.publish import publish
from fadeline.datasets import fleet, operation
from fadeline.datasets.batch import BatchCells, Continuation
from fadeline.datasets.profile import Profile
from fadeline.operators import capacity, gates, stages
from fadeline.sources import listing
from fadeline.sources.tables import Tables
from tests.support import (
    NAN,
    frame,
    create_single_cell_df,
    table,
    collect_sorted_tuples,
    collect_column,
)

EARLY = datetime(2024, 1, 1)
LATE = datetime(2024, 6, 1)


def batch_cycles(*cells):
    """Build a `batch_cycles` DataFrame from (batch, cell index, final current per cycle) tuples."""
    return table(
        "batch_cycles",
        [
            (
                batch,
                cell_index,
                cycle_pos,
                [0, 1],
                [3, 3],
                [1, current],
                [25, 25],
                [1, 1],
                [0, 1],
            )
            for batch, cell_index, currents in cells
            for cycle_pos, current in enumerate(currents)
        ],
    )


def collect_converted_cycles(dataset):
    return collect_sorted_tuples(
        dataset.convert().select("batch", "cell_name", "cycle_number").distinct()
    )


def test_work_list_parses_paths_and_selects_latest_candidate():
    expected = {
        "control/B 1/a+b%20.v2.csv": ("control", "B 1", "a+b%20.v2", True),
        "control/B 1/a+b%20.v2.txt": ("control", "B 1", "a+b%20.v2", False),
        "control/B 1/old/c.csv": ("control", "old", "c", False),
        "status/.hidden": ("status", "all", ".hidden", True),
        "status/open.": ("status", "all", "open.", True),
        "operation/G/c.MAT": ("operation", "G", "c", False),
        "batch/2018-04-12_after_2017-06-30.mat": ("batch", "2017-06-30", None, True),
        "batch/rack.1.mat": ("batch", "rack.1", None, True),
        "Status/c.pkl": (None, None, None, False),
        "clock": (None, None, None, False),
    }
    files = [(n, path, EARLY if n else LATE) for n, path in enumerate(expected)]
    actual = collect_sorted_tuples(listing.work_list(table("source_files", files)))
    assert [row[1:] for row in actual] == list(expected.values())


def test_each_valid_charge_starts_new_cycle():
    op_types = [
        "discharge",
        "charge",
        "impedance",
        "discharge",
        "charge",
        "charge",
        "discharge",
    ]
    operations = [(op_type, ([0.0],) * 4) for op_type in op_types]
    operations[4] = ("charge", ([],) * 4)
    indexed = operation.index_operations(table("operation_cells", [(1, operations)]))
    assert collect_column(indexed, "cycle_number", "op_idx") == [
        0,
        1,
        None,
        1,
        None,
        2,
        2,
    ]


def test_continuation_offset_includes_dropped_cycles():
    cycles = batch_cycles(("2017-05-12", 0, [-1, -1, 1]), ("2017-06-30", 7, [-1, -1]))
    assert collect_converted_cycles(BatchCells(cycles)) == [
        ("2017-05-12", "#1", n) for n in (1, 2, 4, 5)
    ]


def test_skips_continuation_when_either_cell_is_missing():
    cycles = batch_cycles(("2017-05-12", 0, [-1]), ("2017-06-30", 8, [-1]))
    assert collect_converted_cycles(BatchCells(cycles)) == [("2017-05-12", "#1", 1)]


def test_exclusions_and_continuations_can_be_overridden():
    cycles = batch_cycles(("a", 0, [-1]), ("a", 1, [-1]), ("b", 5, [-1]))
    custom_dataset = BatchCells(cycles, {"a": [1]}, [Continuation("a", 0, "b", 5)])
    assert collect_converted_cycles(custom_dataset) == [("a", "#1", 1), ("a", "#1", 2)]
    assert len(collect_converted_cycles(BatchCells(cycles, {}, []))) == 3


def test_filtered_batch_dataset_includes_continuation_cycles():
    cycles = batch_cycles(
        ("2017-05-12", 0, [-1]), ("2017-05-12", 5, [-1]), ("2017-06-30", 7, [-1])
    )
    dataset = BatchCells(cycles)
    filtered = dataset.only(dataset.cells().where("cell_name = '#1'"))
    assert collect_converted_cycles(filtered) == [
        ("2017-05-12", "#1", 1),
        ("2017-05-12", "#1", 2),
    ]


def test_quarantines_entire_ragged_cycle_without_renumbering(spark, tmp_path):
    valid_df = batch_cycles(("a", 0, [-1, -1])).where("cycle_pos = 1")
    ragged_df = table("batch_cycles", [("a", 0, 0, [0, 1], [3.5])] * 2)
    store = publish(spark, [BatchCells(valid_df.union(ragged_df))], str(tmp_path))
    assert collect_sorted_tuples(store.read(), "sample_idx", "cycle_number") == [
        (0, 2),
        (1, 2),
    ]
    quarantine = spark.read.parquet(str(tmp_path / "quarantine/records"))
    assert collect_sorted_tuples(quarantine, "record_pos", "fault", "record_json") == [
        (0, "ragged", '{"t_min":[0.0,1.0],"voltage_v":[3.5]}')
    ]


@pytest.mark.parametrize("options, n_files", [({}, 1), ({"blocks_per_stretch": 1}, 3)])
def test_long_continued_cell_preserves_order_across_files(
    spark, tmp_path, options, n_files
):
    cycles = batch_cycles(
        ("2017-05-12", 0, [-1] * 1200), ("2017-06-30", 7, [-1] * 1000)
    )
    store = publish(spark, [BatchCells(cycles.union(cycles), **options)], str(tmp_path))
    cell_key = ("batch", "2017-05-12", "#1")
    stored = pd.read_parquet(store.folder(*cell_key))
    assert list(stored.sample_idx) == list(range(4400))
    assert list(stored.cycle_number[::2]) == list(range(1, 2201))
    assert len(store.read(*cell_key).inputFiles()) == n_files


def test_unknown_dataset_raises_value_error(spark, awkward_dir):
    with pytest.raises(ValueError, match="unknown dataset"):
        fleet.from_tables(Tables(spark, awkward_dir), ["clocks"])


def test_custom_profile_converts_new_dataset():
    profile = Profile(
        columns={
            "sample_idx": "row",
            "cycle_number": "loop",
            "time": "`t/h`",
            "current": "ma",
        },
        units={"time": "h", "current": "mA"},
        stage_rule=stages.from_current_fill,
        gates=[gates.charged_and_discharged(), gates.continuous(7200)],
        capacity_rule=capacity.from_current_integral,
    )
    readings = [
        (1, 5, 500),
        (1, 6, 500),
        (1, 7, -250),
        (1, 8, NAN),
        (2, 9, 500),
        (2, 10, 500),
    ]
    rows = [("A", idx, *reading) for idx, reading in enumerate(readings)]
    raw_df = frame("rig string, row bigint, loop int, `t/h` int, ma double", rows)
    assert collect_sorted_tuples(
        profile.convert(raw_df, ["rig"]), "time", "current", "charge_stage", "capacity"
    ) == [
        (0, 0.5, 1, 0),
        (3600, 0.5, 1, 0.5),
        (7200, -0.25, 3, 0),
        (10800, None, 3, None),
    ]


def test_cleans_unified_columns_without_explicit_mapping():
    profile = Profile(
        columns={}, units={"current": "mA"}, stage_rule=stages.from_current_split
    )
    raw_df = create_single_cell_df(
        "time voltage current", [(0, NAN, 500), (1, 3.7, NAN)]
    )
    converted = collect_sorted_tuples(
        profile.convert(raw_df, ["cell_id"]), "voltage", "current", "charge_stage"
    )
    assert converted == [(None, 0.5, 1), (3.7, None, 0)]
