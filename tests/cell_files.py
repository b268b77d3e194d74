"""Writers that produce synthetic test files in the four raw file formats."""

import csv
import io
import pickle
import struct
import zlib
from collections.abc import Iterable, Mapping, Sequence
from importlib.util import find_spec

import numpy as np
import pytest

CSV_HEADER = (
    "cycle number",
    "time/s",
    "Ecell/V",
    "<I>/mA",
    "control/mA",
    "control/V",
    "Q charge/mA.h",
    "Q discharge/mA.h",
)
PICKLE_COLUMNS = ("Status", "Time (s)", "Voltage (V)", "Current (mA)", "Capacity (mAh)")
CLOCK_FIELDS = ("system_time", "voltage_V", "current_A", "temperature_C", "capacity_Ah")
OPERATION_FIELDS = (
    "Time",
    "Voltage_measured",
    "Current_measured",
    "Temperature_measured",
)
BATCH_FIELDS = ("t", "V", "I", "T", "Qc", "Qd")

skip_if_h5py_installed = pytest.mark.skipif(
    find_spec("h5py") is not None,
    reason="`batch_file` leaves out bookkeeping that h5py checks",
)


def make_valid_csv_rows(
    n_cycles: int, capacity_mah: float = 3000, step_s: float = 10
) -> list[tuple]:
    """Return log rows in `CSV_HEADER` column order, one per stage of each cycle."""
    stages = [(500, capacity_mah, 0), (0, 0, 0), (-500, 0, capacity_mah), (0, 0, 0)]
    return [
        (
            cycle + 1,
            (4 * cycle + stage_index) * step_s,
            3.7,
            current,
            current,
            0,
            charge,
            discharge,
        )
        for cycle in range(n_cycles)
        for stage_index, (current, charge, discharge) in enumerate(stages)
    ]


def make_csv_file(
    rows: Iterable[Sequence], header: Sequence[str] = CSV_HEADER
) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows([header, *rows])
    return buffer.getvalue().encode()


def make_pickle_file(
    cycles: Iterable[tuple[int, Sequence | None]], table_factory=dict
) -> bytes:
    def to_columns(samples):
        rows = [sample or [None] * 5 for sample in samples or []]
        return {name: [row[i] for row in rows] for i, name in enumerate(PICKLE_COLUMNS)}

    return pickle.dumps(
        {
            "cell": {
                "data": {key: table_factory(to_columns(rows)) for key, rows in cycles}
            }
        }
    )


class MatStructArray(list):
    """A MAT struct array, represented as a list of dictionaries."""


def make_mat_file(variables: Mapping[str, object], compress: bool = True) -> bytes:
    """Serialize `variables` to a MAT v5 file.

    Supports strings, NumPy vectors, tuples (as cell arrays), dictionaries and `MatStructArray`.
    """
    elements = [_encode_mat_array(value, name) for name, value in variables.items()]
    if compress:
        elements = [
            struct.pack("<II", 15, len(payload)) + payload
            for payload in map(zlib.compress, elements)
        ]
    return b"MATLAB 5.0 MAT-file".ljust(124) + b"\x00\x01IM" + b"".join(elements)


def make_clock_file(cycles: Iterable[Sequence | None]) -> bytes:
    def make_record(timestamps, *vectors):
        timestamp_strings = tuple(ts or "" for ts in timestamps or [])
        return dict(
            zip(CLOCK_FIELDS, [timestamp_strings, *map(_to_float_array, vectors)])
        )

    return make_mat_file(
        {
            "rig": "bay 2",
            "data": MatStructArray(make_record(*(c or [None] * 5)) for c in cycles),
        }
    )


def make_operation_file(name: str, operations: Iterable[Sequence | None]) -> bytes:
    def make_record(op_type, readings):
        vectors = map(_to_float_array, readings or [None] * 4)
        return {"type": op_type or "", "data": dict(zip(OPERATION_FIELDS, vectors))}

    records = MatStructArray(
        make_record(*(operation or (None, None))) for operation in operations
    )
    return make_mat_file({name: {"cycle": records}}, compress=False)


def make_batch_file(cells: Sequence[Sequence[Sequence]]) -> bytes:
    """Build an HDF5-based MAT file from `cells`, each a list of cycles with six vectors."""
    writer = _Hdf5Writer()

    def write_field(addresses: list[int]) -> int:
        return (
            addresses[0]
            if len(addresses) == 1
            else writer.array(np.array(addresses, "<u8"), 7)
        )

    def write_cell(cycles: Sequence[Sequence]) -> int:
        if not cycles:
            return writer.vector(None)
        columns = zip(BATCH_FIELDS, zip(*cycles))
        return writer.group(
            {
                name: write_field([*map(writer.vector, column)])
                for name, column in columns
            }
        )

    return writer.finish(
        writer.group(
            {"batch": writer.group({"cycles": write_field([*map(write_cell, cells)])})}
        )
    )


def _to_float_array(values: Sequence | None) -> np.ndarray:
    return np.array(values or [], float)


def _encode_mat_element(type_code: int, payload: bytes) -> bytes:
    if 0 < len(payload) <= 4:
        return struct.pack("<HH4s", type_code, len(payload), payload)
    return struct.pack("<II", type_code, len(payload)) + _pad_to_8_bytes(payload)


def _encode_mat_array(value: object, name: str = "") -> bytes:
    value = MatStructArray([value]) if isinstance(value, dict) else value
    if isinstance(value, str):
        array_class = 4
        elements = [_encode_mat_element(4, value.encode("utf-16-le"))]
    elif isinstance(value, np.ndarray):
        array_class = 6
        elements = [
            _encode_mat_element({"f": 9, "u": 2}[value.dtype.kind], value.tobytes())
        ]
    elif isinstance(value, tuple):
        array_class = 1
        elements = [*map(_encode_mat_array, value)]
    else:
        field_names = b"".join(field.encode().ljust(32, b"\0") for field in value[0])
        fields = [
            _encode_mat_array(item) for record in value for item in record.values()
        ]
        array_class = 2
        elements = [
            _encode_mat_element(5, struct.pack("<i", 32)),
            _encode_mat_element(1, field_names),
            *fields,
        ]
    flags = struct.pack("<II", array_class, 0)
    shape = struct.pack("<ii", 1, len(value))
    header = [
        _encode_mat_element(6, flags),
        _encode_mat_element(5, shape),
        _encode_mat_element(1, name.encode()),
    ]
    return _encode_mat_element(14, b"".join(header + elements))


class _Hdf5Writer:
    """Minimal HDF5 writer.

    Short arrays use compact layout, medium ones contiguous layout and long ones deflated chunks.
    """

    def __init__(self):
        self.data = bytearray(96)

    def put(self, data: bytes) -> int:
        self.data += data
        return len(self.data) - len(data)

    def vector(self, values: Sequence | None) -> int:
        return (
            self.array(_to_float_array(values), 1)
            if values
            else self.array(np.zeros(2, "<u8"), 0)
        )

    def array(self, values: np.ndarray, type_class: int) -> int:
        messages = {
            1: struct.pack("<BB6xQQ", 1, 2, 1, len(values)),
            3: struct.pack("<B3xI", 16 + type_class, 8),
        }
        if len(values) < 4:
            messages[8] = struct.pack("<BBH", 3, 0, values.nbytes) + values.tobytes()
        elif len(values) < 10:
            messages[8] = struct.pack(
                "<BBQQ", 3, 1, self.put(values.tobytes()), values.nbytes
            )
        else:
            leaves = []
            for start in range(0, len(values), 5):
                chunk = zlib.compress(values[start : start + 5].tobytes().ljust(40))
                key = struct.pack("<II3Q", len(chunk), 0, 0, start, 0)
                leaves.append((key, self.tree(0, [(key, self.put(chunk))])))
            messages[8] = struct.pack("<BBBQ3I", 3, 2, 3, self.tree(1, leaves), 1, 5, 8)
            messages[11] = struct.pack("<BB6x4H8sI4x", 1, 1, 1, 8, 1, 1, b"deflate", 3)
        return self.header(messages)

    def group(self, members: Mapping[str, int]) -> int:
        names, nodes = bytes(8), []
        for name, address in sorted(members.items()):
            node_address = self.put(
                struct.pack("<4sBxHQQ24x", b"SNOD", 1, 1, len(names), address)
            )
            nodes.append((bytes(8), node_address))
            names += _pad_to_8_bytes(name.encode() + b"\0")
        heap_address = self.put(
            struct.pack("<4s4x3Q", b"HEAP", len(names), 1, self.put(names))
        )
        return self.header({17: struct.pack("<QQ", self.tree(0, nodes), heap_address)})

    def tree(self, level: int, children: list[tuple[bytes, int]]) -> int:
        entries = b"".join(
            key + struct.pack("<Q", address) for key, address in children
        )
        return self.put(
            struct.pack("<4sxBH16x", b"TREE", level, len(children)) + entries
        )

    def header(self, messages: Mapping[int, bytes]) -> int:
        """Write an object header with all its messages in a continuation block."""
        bodies = [
            (msg_type, _pad_to_8_bytes(body)) for msg_type, body in messages.items()
        ]
        block = b"".join(
            struct.pack("<HH4x", msg_type, len(body)) + body
            for msg_type, body in bodies
        )
        continuation = struct.pack("<HH4xQQ", 16, 16, self.put(block), len(block))
        return self.put(
            struct.pack("<BxHII4x", 1, len(bodies) + 1, 1, len(continuation))
            + continuation
        )

    def finish(self, root_address: int) -> bytes:
        self.data[:72] = struct.pack(
            "<8s5xBB49xQ", b"\x89HDF\r\n\x1a\n", 8, 8, root_address
        )
        return b"MATLAB 7.3 MAT-file".ljust(512) + bytes(self.data)


def _pad_to_8_bytes(data: bytes) -> bytes:
    return data + bytes(-len(data) % 8)
