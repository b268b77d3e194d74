"""Small edge-case tables covering missing values, duplicates and boundary values.

All data is synthetic and comes from a seeded random generator.
"""

from datetime import datetime, timedelta
from random import Random

from tests.support import INF, NAN

START_TIME = datetime(2024, 3, 10, 1, 30)
FOLDERS = (
    "Dataset_1_NCA_battery",
    "Dataset_2_NCM_battery",
    "Dataset_3_NCM_NCA_battery",
    "trial",
)
EDGE_CASE_NAMES = (
    "007",
    "2024-01-01",
    "a b+c#1",
    "50%25=x",
    "Zelle ä电",
    "_hidden",
    ".dot",
    "[*]",
    "x" * 90,
)
TIME_STEPS_S = (0, 0.1, 1, 5, 10, 30, 30, 30, 60, 60, 120, 599.5)
TIME_JUMPS_S = (-50, 600, 601, 3599, 3600)
DELAYS_S = (-1, 5, 600, 600.5, 3600, 3601, 90_000)
IDLE_CURRENTS_A = (0, 0, 0, 0.001, -0.001, 0.005, -0.005, 0.01, -0.01)


class EdgeCaseTableGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.files = []

    def build(self) -> dict[str, list]:
        tables = {
            "control_log": self.repeated(
                [row for n in range(9) for row in self.control_file(n)]
            ),
            "clock_cells": [
                (self.file("clock/B", n), self.clock_cycles()) for n in range(4)
            ],
            "status_cells": [
                (self.file("status", n), self.status_cycles()) for n in range(4)
            ],
            "operation_cells": [
                (self.file("operation/G", n), self.operations()) for n in range(4)
            ],
            "batch_cycles": self.repeated(self.batch_cycles()),
            "archive_cells": [self.catalogue_entry(n) for n in range(18)],
            "archive_samples": [
                row for n in range(2, 20) for row in self.archived_cell(n)
            ],
            "live_feed": self.repeated(
                [row for n in range(4) for row in self.channel(n)]
            ),
        }
        orphan_paths = (
            "clock",
            "status/a.",
            "status/.a",
            "batch/x_2018-04-12_2017-05-12.mat",
            "clock//",
        )
        self.files += [
            (100 + n, path, START_TIME) for n, path in enumerate(orphan_paths)
        ]
        # Omit the first file, and add a newer file with the same stem as the first clock file.
        return tables | {
            "source_files": [*self.files[1:], (99, "clock/B/007.new", datetime.max)]
        }

    def spoil(self, value, probability=0.04, faults=(None, NAN, INF, -INF)):
        return (
            self.random.choice(faults) if self.random.random() < probability else value
        )

    def repeated(self, rows: list) -> list:
        rows = rows + self.random.sample(rows, len(rows) // 10)
        return self.random.sample(rows, len(rows))

    def file(self, folder: str, name_index: int) -> int:
        self.files.append(
            (len(self.files), f"{folder}/{EDGE_CASE_NAMES[name_index]}.mat", START_TIME)
        )
        return len(self.files) - 1

    def cycle(self, capacity: float = 1.0) -> list[tuple]:
        """Generate (stage, time, voltage, current, capacity, temperature) rows for one cycle."""
        rows = []
        time = self.random.choice((0, 0, 0, 12.3))
        for stage, voltages, nominal_current in (
            (1, (3.2, 3.9, 4.195, 4.2), 1.0),
            (2, (4.19, self.random.choice((4.19, 4.18)), 4.19), None),
            (3, (4.05, self.random.uniform(3.0, 4.3), 3.5, 2.0), -2.0),
            (4, (2.9,), None),
        ):
            for step, voltage in enumerate(self.spoil(voltages, faults=[()]), 1):
                current = self.spoil(
                    nominal_current, faults=(1.0, -2.0)
                ) or self.random.choice(IDLE_CURRENTS_A)
                readings = (
                    self.spoil(voltage, 0.02, (0.0, 6.553)),
                    current,
                    self.spoil(capacity * step / len(voltages), 0.01, (-0.1, 0.0)),
                    self.spoil(self.random.uniform(-7, 40), 0.02, (-199.9,)),
                )
                rows.append((stage, self.spoil(time), *map(self.spoil, readings)))
                time += self.spoil(self.random.choice(TIME_STEPS_S), 0.02, TIME_JUMPS_S)
        return self.spoil(rows, faults=([], rows[:1]))

    def vectors(self, *vectors: list) -> list:
        return [self.spoil(vector, 0.02, (None, vector[1:])) for vector in vectors]

    def control_file(self, file_index: int) -> list[tuple]:
        file_id = self.file(f"control/{FOLDERS[file_index % 4]}", file_index)
        rows = []
        for cycle_number in range(12):
            capacity = self.random.choice((2.5, 2.5, 2.51, 2.49, 2.48, 3.5, 3.501, 1.6))
            cycle_label = self.spoil(cycle_number, faults=(0, 3000))
            for stage, time, voltage, current, charge, _ in self.cycle(capacity):
                fill_value = self.random.choice((0, None, NAN))
                control_ma = {1: 500, 3: -500}.get(
                    stage, self.random.choice((fill_value, 1e-5, -1e-5))
                )
                control_v = self.spoil(fill_value, 0.02, (4.2, 1e-5, INF))
                counters = (
                    (fill_value, _to_milli_units(charge))
                    if stage == 3
                    else (_to_milli_units(charge), fill_value)
                )
                fields = (
                    time,
                    voltage,
                    _to_milli_units(current),
                    control_ma,
                    control_v,
                    *counters,
                )
                rows.append(
                    (file_id, len(rows), self.spoil(cycle_label, 0.02, [None]), *fields)
                )
        return rows

    def clock_cycles(self) -> list:
        invalid_timestamps = (
            None,
            "",
            "2023-02-29,1:1:1",
            "2024-3-10,24:0:0",
            "2024-3-10,1:1:60",
            "24-3-1,1:1:1",
        )
        cycles = []
        for _ in range(10):
            _, _, voltage, current, capacity, temperature = _rows_to_columns(
                self.cycle()
            )
            sample_times = [
                START_TIME + timedelta(seconds=self.random.randrange(7200))
                for _ in voltage
            ]
            timestamps = [
                f"{dt:%Y-%m-%d},{dt.hour}:{dt.minute}:{dt:%S}" for dt in sample_times
            ]
            timestamps = [
                self.spoil(ts, 0.02, (*invalid_timestamps, f"{ts}\n"))
                for ts in timestamps
            ]
            record = tuple(
                self.vectors(timestamps, voltage, current, temperature, capacity)
            )
            cycles.append(self.spoil(record, faults=[None]))
        return cycles

    def status_cycles(self) -> list:
        status_by_stage = {
            1: "CC charge",
            2: "Rest",
            3: " CC DisCharge_0",
            4: "DİSCHARGE",
        }

        def make_sample(stage, time, voltage, current, capacity, _):
            status = self.spoil(status_by_stage[stage], faults=(None, ""))
            fields = (
                status,
                time,
                voltage,
                _to_milli_units(current),
                _to_milli_units(capacity),
            )
            return self.spoil(fields, 0.02, [None])

        return [
            (
                key,
                self.spoil([make_sample(*row) for row in self.cycle()], faults=[None]),
            )
            for key in self.random.sample(range(-2, 30), 10)
        ]

    def operations(self) -> list:
        operations = []
        for i in range(24):
            edge_case_types = (
                "charge",
                "discharge",
                "impedance",
                "Charge",
                "discharge ",
                None,
            )
            op_type = self.spoil(("discharge", "charge")[i % 2], 0.2, edge_case_types)
            _, time, voltage, current, _, temperature = _rows_to_columns(
                self.cycle()[:5]
            )
            readings = tuple(self.vectors(time, voltage, current, temperature))
            operation = (op_type, self.spoil(readings, faults=[None]))
            operations.append(self.spoil(operation, faults=[None]))
        return operations

    def batch_cycles(self) -> list[tuple]:
        cells_by_batch = {
            "2017-05-12": (0, 1, 8),
            "2017-06-30": (0, 7, 9),
            "rack": (7, 8),
        }
        rows = []
        for batch, index in (
            (batch, index)
            for batch in cells_by_batch
            for index in cells_by_batch[batch]
        ):
            for position in (*self.random.sample(range(8), 6), 1500):
                _, time, voltage, current, capacity, temperature = _rows_to_columns(
                    self.cycle()
                )
                minutes = [seconds and seconds / 60 for seconds in time]
                vectors = self.vectors(
                    minutes, voltage, current, temperature, capacity, capacity
                )
                rows.append((batch, index, position, *vectors))
        return rows

    def catalogue_entry(self, cell_id: int) -> tuple:
        # Covers a branch, a chain, a self-reference, a circular reference with a descendant,
        # and a missing parent.
        parent_ids = {2: 1, 3: 2, 4: 2, 5: 4, 6: 6, 7: 8, 8: 7, 9: 8, 10: 777}
        return (
            cell_id,
            ("control", "clock")[cell_id % 2],
            ("", "2020-01-01")[cell_id // 9],
            EDGE_CASE_NAMES[cell_id % 9],
            self.random.choice(("NCA", "nca", None)),
            self.spoil(1.0, 0.2, (None, NAN, 0.0, -1.0)),
            self.spoil(25.0, 0.3),
            self.spoil(1.0, 0.3),
            parent_ids.get(cell_id),
            self.random.choice((True, False, None)),
        )

    def archived_cell(self, cell_id: int) -> list[tuple]:
        rows, sample_index = [], 0
        cycle_numbers = [
            n
            for n in range(self.random.choice((2, 14, 14)))
            if self.random.random() < 0.9
        ]
        for age, cycle_number in enumerate(
            [*cycle_numbers, *self.random.sample((1023, 1024, 5000, 3), 2)]
        ):
            capacity = self.spoil(
                1 - age**2 / self.random.choice((600, 900)), 0.1, (0.8, 0.5, 0.0)
            )
            for stage, time, voltage, current, charge, temperature in self.cycle(
                capacity
            ):
                sample_index += self.spoil(1, faults=(2, 20_000))
                stage_label = self.spoil(stage, 0.02, (0, 10, 1))
                rows.append(
                    (
                        cell_id,
                        sample_index,
                        cycle_number,
                        time,
                        voltage,
                        current,
                        stage_label,
                        charge,
                        temperature,
                    )
                )
        return self.random.sample(rows, len(rows))

    def channel(self, channel_id: int) -> list[tuple]:
        modes_by_stage = {
            1: ("CC_CHG", " cv_chg "),
            2: ("REST",),
            3: ("cc_DCHG",),
            4: ("PAUSE", "\tCC_CHG"),
        }
        rows, event_time = [], START_TIME
        for cycle_index in range(8):
            for stage, *_ in self.cycle():
                event_time += timedelta(
                    seconds=self.spoil(
                        self.random.choice(TIME_STEPS_S), 0.04, TIME_JUMPS_S
                    )
                )
                delay = timedelta(seconds=self.random.choice(DELAYS_S))
                load = {1: -1000, 3: 2000}.get(
                    stage, self.random.choice((0, 10, -10, 11))
                )
                mode = self.random.choice(modes_by_stage[stage])
                fields = (cycle_index, mode, 3000 + len(rows), load, 251)
                timestamps = (self.spoil(event_time, faults=[None]), event_time + delay)
                nullable_fields = [self.spoil(field, faults=[None]) for field in fields]
                rows.append((channel_id, len(rows), *timestamps, *nullable_fields))
        return [row for row in rows if self.random.random() < 0.97]


def _rows_to_columns(rows: list[tuple]) -> list[list]:
    return [[row[i] for row in rows] for i in range(6)]


def _to_milli_units(value: float | None) -> float | None:
    return value and value * 1000
