"""Small test cases with hand-computed results, independent of the SQL definitions."""

from datetime import datetime

import pytest

from fadeline.conversion.publish import get_cell_store
from fadeline.plans import ageing, archive, conversion, cycles, raw_audit
from tests.cell_files import make_valid_csv_rows, make_pickle_file
from tests.support import frame, collect_sorted_tuples, write_tables


def record(cell_id, continues=None):
    return {"cell_id": cell_id, "nominal_ah": 1.0, "continues_cell_id": continues}


def make_discharge_samples(cell_id, *capacities):
    """Return one discharge sample per cycle, with the given capacities."""
    return [(cell_id, n, n + 1, 0.0, 3.0, -1.0, 3, q) for n, q in enumerate(capacities)]


def test_handles_interrupted_branching_and_circular_records(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        archive_cells=map(record, range(1, 7), (None, 1, 1, 2, None, 6)),
        archive_samples=[
            *make_discharge_samples(1, 0.95),
            *make_discharge_samples(2, 0.9),
            *make_discharge_samples(3, 0.9, 0.9),
            *make_discharge_samples(4, 0.7, 0.7),
            *make_discharge_samples(5, 0.95),
            *make_discharge_samples(6, 0.5),
        ],
    )
    assert collect_sorted_tuples(
        archive.suggest_cell_exclusions(spark, data_dir), "cell_id", "reason"
    ) == [
        *[(n, "continued") for n in (2, 3, 4)],
        (5, "unfinished"),
        (6, "continued"),
    ]
    fade = ageing.stitched_capacity_fade(spark, data_dir)
    assert collect_sorted_tuples(
        fade, "on_main_path", "root_cell_id", "age_cycles", "cell_id"
    ) == [
        (False, None, None, 6),
        *[(False, 1, age, 3) for age in (2, 3)],
        *[(True, 1, age, cell) for age, cell in enumerate((1, 2, 4, 4), 1)],
        (True, 5, 1, 5),
    ]


def test_single_cycle_energy_resistance_and_glitch_repair(spark, tmp_path):
    readings = [(0, 4, 1, 1), (360, 4, 1, 1), (361, 4, 0, 2), (370, 3.5, -2, 3)]
    readings += [(550, 0, -2, 3), (730, 3, -2, 3)]
    samples = [(1, n, 1, *reading) for n, reading in enumerate(readings)]
    data_dir = write_tables(tmp_path, archive_samples=samples)
    [energy] = collect_sorted_tuples(
        cycles.cycle_energy(spark, data_dir), "charge_wh", "discharge_wh"
    )
    assert energy == pytest.approx((0.4, 0.0175 + 0.3))
    assert collect_sorted_tuples(cycles.step_resistance(spark, data_dir)) == [
        (1, 1, 3, 0.25, 1.0)
    ]
    assert collect_sorted_tuples(archive.repair_sensor_glitches(spark, data_dir)) == [
        (1, 4, "voltage", 1, 0, 3.25)
    ]


def test_fade_rates(spark, tmp_path):
    samples = [
        *make_discharge_samples(1, 1, 0.99, 0.98),
        *make_discharge_samples(2, 1, 0.97, 0.94),
        *make_discharge_samples(3, 1, 0.5),
    ]
    data_dir = write_tables(
        tmp_path, archive_cells=map(record, (1, 2, 3)), archive_samples=samples
    )
    [rates] = collect_sorted_tuples(ageing.fade_rate_by_condition(spark, data_dir))
    assert rates[3:] == pytest.approx((2, 0.02, 0.01, 0.03))


def test_audits_log_with_one_interrupted_cycle(spark, tmp_path):
    lines = [
        *make_valid_csv_rows(1),
        *make_valid_csv_rows(2, step_s=600)[4:],
        (None, 0.0),
    ]
    data_dir = write_tables(
        tmp_path,
        source_files=[(1, "control/B/a.csv", datetime(2024, 1, 1))],
        control_log=[*((1, n, *line) for n, line in enumerate(lines)), (2, 0, None)],
    )
    rejected_cycle = ("control", "B", "a", 2, 4, 600.0, True, False, False)
    assert collect_sorted_tuples(raw_audit.rejected_cycles(spark, data_dir)) == [
        rejected_cycle
    ]
    assert ("control", 10, 1, 1, 4, 4) in collect_sorted_tuples(
        raw_audit.conversion_balance(spark, data_dir)
    )
    retained_by_limit = dict(
        collect_sorted_tuples(
            raw_audit.gap_limit_sweep(spark, data_dir), "limit_s", "n_kept"
        )
    )
    assert retained_by_limit == {300: 1, 600: 1, 1200: 2, 3600: 2, 7200: 2}
    assert collect_sorted_tuples(raw_audit.stage_rule_agreement(spark, data_dir)) == [
        (stage, stage, filled_stage, 2, 1)
        for stage, filled_stage in enumerate((1, 1, 3, 3), 1)
    ]


def test_compares_reexported_file_by_cycle(spark, tmp_path):
    def make_cycle(*voltages):
        return [
            ("discharge", float(n), volts, -500.0, 1.0)
            for n, volts in enumerate(voltages)
        ]

    old_cycles = {
        1: make_cycle(4, 3),
        2: make_cycle(4, 3),
        3: make_cycle(4, 3, 2),
        4: make_cycle(4, 3),
    }
    new_cycles = {
        2: make_cycle(4, 3 + 1e-9),
        3: make_cycle(4, None, 2.1),
        4: make_cycle(4, 3, 2),
        5: make_cycle(4, 3),
    }
    # The latest version is deliberately corrupt, and the oldest arrives out of order.
    versions = [
        (2, make_pickle_file(new_cycles.items())),
        (3, b"?"),
        (1, make_pickle_file(old_cycles.items())),
    ]
    inbox = [
        (n, "a.pkl", datetime(2024, 1, day), data)
        for n, (day, data) in enumerate(versions)
    ]
    report = conversion.compare_cell_stores(
        spark, write_tables(tmp_path, inbox_files=inbox)
    )
    assert collect_sorted_tuples(report) == [
        ("a.pkl", 1, 2, 0, 0, "removed"),
        ("a.pkl", 2, 2, 2, 0, "same"),
        ("a.pkl", 3, 3, 3, 2, "changed"),
        ("a.pkl", 4, 2, 3, 0, "changed"),
        ("a.pkl", 5, 0, 2, 0, "added"),
    ]


def test_inspection_reads_only_requested_cells(spark, tmp_path, caplog):
    schema = "dataset string, batch string, cell_name string, sample_idx long, cycle_number int"
    rows = [("d", "b", name, 0, cycle, 3, 1.5) for name, cycle in zip("xyz", (2, 1, 2))]
    samples = frame(f"{schema}, charge_stage int, capacity double", rows)
    get_cell_store(spark, str(tmp_path)).write(samples)
    curves = conversion.inspect_stored_cells(
        spark, str(tmp_path), ["d/b/x", "d/b/y", "d/b/none"]
    )
    assert collect_sorted_tuples(
        curves, "cell_name", "curve", "cycle_number", "capacity"
    ) == [
        ("x", "cycle", 2, None),
        ("x", "fade", 2, 1.5),
        ("y", "fade", 1, 1.5),
    ]
    assert len(curves.inputFiles()) == 2
    assert caplog.messages[-2:] == [
        "cell d/b/y has no cycle 2",
        "cell d/b/none has no cycle 2",
    ]
    self_diff = conversion.compare_cell_stores(
        spark, str(tmp_path), against=str(tmp_path)
    )
    assert collect_sorted_tuples(self_diff, "change") == [("same",)] * 3
