"""Decoders for the per-cell MAT files (level 5, little-endian) of the `clock` and `operation` datasets.

Supports only the types these two layouts use: struct, cell, character and real numeric arrays,
optionally compressed. Fields that are not requested are skipped without being parsed.
"""

import math
import struct
import zlib
from collections.abc import Iterator, Sequence

import numpy as np

# Map the measurement arrays of `clock_cells` and `operation_cells` to their MAT field names.
CLOCK_FIELDS = {
    "voltage_v": "voltage_V",
    "current_a": "current_A",
    "temperature_c": "temperature_C",
    "capacity_ah": "capacity_Ah",
}
OPERATION_FIELDS = {
    "time_s": "Time",
    "voltage_v": "Voltage_measured",
    "current_a": "Current_measured",
    "temperature_c": "Temperature_measured",
}

# MAT-file format constants: the header's version and endian indicator, element types and array classes.
_HEADER_BYTES, _HEADER_MARK = 128, b"\x00\x01IM"
_INTEGER_TYPES = {
    1: "i1",
    2: "u1",
    3: "i2",
    4: "u2",
    5: "i4",
    6: "u4",
    12: "i8",
    13: "u8",
}
_NUMBER_TYPES = _INTEGER_TYPES | {7: "f4", 9: "f8"}
_TEXT_TYPES = {2: "latin-1", 4: "utf-16-le", 16: "utf-8", 17: "utf-16-le"}
_ARRAY_TYPE, _COMPRESSED_TYPE = 14, 15
_CELL_CLASS = 1
_STRUCT_CLASS = 2
_TEXT_CLASS = 4
_NUMBER_CLASSES = range(6, 16)


def decode_clock_cell(data: bytes, stem: str) -> tuple[list[dict], int]:
    """Return the cycles in the MAT variable `data`, along with their count."""
    cycles = [
        {
            "system_time": [
                timestamp.text() for timestamp in cycle["system_time"].cells()
            ],
            **{name: cycle[field].numbers() for name, field in CLOCK_FIELDS.items()},
        }
        for cycle in _find_variable(data, "data").records(
            ["system_time", *CLOCK_FIELDS.values()]
        )
    ]
    return cycles, len(cycles)


def decode_operation_cell(data: bytes, stem: str) -> tuple[list[dict], int]:
    """Return the operations in the MAT variable named after the file stem, along with their count."""
    operations = []
    for operation in (
        _find_variable(data, stem).record(["cycle"])["cycle"].records(["type", "data"])
    ):
        op_type, readings = operation["type"].text(), None
        if op_type in ("charge", "discharge"):
            fields = operation["data"].record(list(OPERATION_FIELDS.values()))
            readings = {
                name: fields[field].numbers()
                for name, field in OPERATION_FIELDS.items()
            }
        operations.append({"op_type": op_type, "readings": readings})
    return operations, len(operations)


class _Array:
    """A MAT array element whose content is decoded lazily."""

    def __init__(self, payload: memoryview):
        self.kind = None
        self.size = 0
        self.name = b""
        self.parts = []
        if payload:
            (_, flags), (_, shape), (_, self.name), *self.parts = _iter_elements(
                payload
            )
            self.kind = flags[0]
            self.size = math.prod(struct.unpack_from(f"<{len(shape) // 4}i", shape))

    def numbers(self) -> np.ndarray:
        if self.size == 0:
            return np.empty(0)
        if self.kind not in _NUMBER_CLASSES or len(self.parts) != 1:
            raise ValueError("a vector does not hold real numbers")
        type_code, payload = self.parts[0]
        return np.frombuffer(payload, f"<{_NUMBER_TYPES[type_code]}", self.size).astype(
            float
        )

    def text(self) -> str | None:
        if self.kind != _TEXT_CLASS:
            return None
        return "".join(
            [
                str(payload, _TEXT_TYPES[type_code], "replace")
                for type_code, payload in self.parts
            ]
        )

    def cells(self) -> list["_Array"]:
        if self.size == 0:
            return []
        if self.kind != _CELL_CLASS or len(self.parts) != self.size:
            raise ValueError("a cell array was expected")
        return [_Array(payload) for _, payload in self.parts]

    def records(self, required_fields: Sequence[str]) -> list[dict[str, "_Array"]]:
        if self.kind != _STRUCT_CLASS:
            raise ValueError(
                f"a struct with the fields {', '.join(required_fields)} was expected"
            )
        (_, name_width), (_, padded_names), *values = self.parts
        raw_names = struct.iter_unpack(
            f"{int.from_bytes(name_width, 'little')}s", padded_names
        )
        names = [
            raw_name.partition(b"\0")[0].decode("latin-1") for (raw_name,) in raw_names
        ]
        if missing_fields := [name for name in required_fields if name not in names]:
            raise ValueError(f"a struct lacks the fields {', '.join(missing_fields)}")
        return [
            {
                name: _Array(values[row * len(names) + names.index(name)][1])
                for name in required_fields
            }
            for row in range(self.size)
        ]

    def record(self, required_fields: Sequence[str]) -> dict[str, "_Array"]:
        if self.size != 1:
            raise ValueError(
                f"one struct with the fields {', '.join(required_fields)} was expected"
            )
        return self.records(required_fields)[0]


def _find_variable(data: bytes, name: str) -> _Array:
    if data[_HEADER_BYTES - len(_HEADER_MARK) : _HEADER_BYTES] != _HEADER_MARK:
        raise ValueError("not a little-endian level-5 MAT file")
    variable = None
    for type_code, payload in _iter_elements(memoryview(data)[_HEADER_BYTES:]):
        if type_code == _COMPRESSED_TYPE:
            [(type_code, payload)] = _iter_elements(
                memoryview(zlib.decompress(payload))
            )
        if (
            type_code == _ARRAY_TYPE
            and (array := _Array(payload)).name == name.encode()
        ):
            variable = array
    if variable is None:
        raise ValueError(f"there is no variable {name!r}")
    return variable


def _iter_elements(buffer: memoryview) -> Iterator[tuple[int, memoryview]]:
    """Yield the type code and payload of each tagged element in `buffer`."""
    offset = 0
    while offset < len(buffer):
        type_code, size = struct.unpack_from("<II", buffer, offset)
        if type_code >> 16:
            # Small data element format: payloads of up to four bytes are packed into the tag.
            type_code, size, start, offset = (
                type_code & 0xFFFF,
                type_code >> 16,
                offset + 4,
                offset + 8,
            )
        else:
            start = offset + 8
            offset = start + size + (0 if type_code == _COMPRESSED_TYPE else -size % 8)
        if start + size > len(buffer):
            raise ValueError("the file is cut off")
        yield type_code, buffer[start : start + size]
