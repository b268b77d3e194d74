"""Decode per-cell pickles of the `status` dataset: `{name: {"data": {cycle number: table}}}`."""

import io
import pickle
from collections.abc import Mapping
from numbers import Integral

import numpy as np
import pandas as pd
import pyarrow as pa

# Cycle table columns, in the same order as the sample fields of `status_cells`.
STATUS_COLUMN = "Status"
NUMBER_COLUMNS = ("Time (s)", "Voltage (V)", "Current (mA)", "Capacity (mAh)")

# Allowlist of globals a pickle may reference. Covers what old and new versions of NumPy and pandas
# need to deserialize arrays and DataFrames.
ALLOWED_NAMES = {
    "__builtin__": ("object", "slice"),
    "builtins": ("object", "slice"),
    "copy_reg": ("_reconstructor",),
    "copyreg": ("_reconstructor",),
    "numpy": ("dtype", "ndarray"),
    "numpy.core.multiarray": ("_reconstruct", "scalar"),
    "numpy.core.numeric": ("_frombuffer",),
    "numpy._core.multiarray": ("_reconstruct", "scalar"),
    "numpy._core.numeric": ("_frombuffer",),
    "pandas": ("DataFrame", "Series", "Index", "RangeIndex"),
    "pandas._libs.arrays": ("__pyx_unpickle_NDArrayBacked",),
    "pandas._libs.internals": ("_unpickle_block",),
    "pandas._libs.missing": ("NA",),
    "pandas.core.arrays.boolean": ("BooleanArray", "BooleanDtype"),
    "pandas.core.arrays.categorical": ("Categorical",),
    "pandas.core.arrays.datetimes": ("DatetimeArray",),
    "pandas.core.arrays.floating": ("FloatingArray", "Float32Dtype", "Float64Dtype"),
    "pandas.core.arrays.integer": (
        "IntegerArray",
        *(f"{kind}{bits}Dtype" for kind in ("Int", "UInt") for bits in (8, 16, 32, 64)),
    ),
    "pandas.core.arrays.string_": ("StringArray", "StringDtype"),
    "pandas.core.arrays.timedeltas": ("TimedeltaArray",),
    "pandas.core.dtypes.dtypes": ("CategoricalDtype",),
    "pandas.core.frame": ("DataFrame",),
    "pandas.core.series": ("Series",),
    "pandas.core.indexes.base": ("Index", "_new_Index"),
    "pandas.core.indexes.datetimes": ("DatetimeIndex", "_new_DatetimeIndex"),
    "pandas.core.indexes.multi": ("MultiIndex",),
    "pandas.core.indexes.range": ("RangeIndex",),
    "pandas.core.internals.blocks": ("new_block",),
    "pandas.core.internals.managers": ("BlockManager", "SingleBlockManager"),
}

# Globals that pickle protocols below 3 use to rebuild array bytes. Mapped to a restricted shim.
_BYTES_BUILDERS = {
    ("_codecs", "encode"),
    ("__builtin__", "bytes"),
    ("builtins", "bytes"),
}


def _as_bytes(text: str = "", encoding: str = "latin1") -> bytes:
    if encoding != "latin1":
        raise pickle.UnpicklingError(f"arrays are not stored as {encoding!r}")
    return text.encode(encoding)


class _RestrictedUnpickler(pickle.Unpickler):
    """Unpickler that rejects globals outside the allowlist before they are imported or called."""

    def find_class(self, module: str, name: str):
        if (module, name) in _BYTES_BUILDERS:
            return _as_bytes
        if name not in ALLOWED_NAMES.get(module, ()):
            raise pickle.UnpicklingError(
                f"{module}.{name} is not a data frame or array type"
            )
        return super().find_class(module, name)


def decode_cell(data: bytes, stem: str) -> tuple[list[tuple[int, list[tuple]]], int]:
    """Return the (cycle number, samples) pairs and cycle count of a file's first entry."""
    entries = _RestrictedUnpickler(io.BytesIO(data)).load()
    cell = next(iter(entries.values()), None) if isinstance(entries, Mapping) else None
    if not isinstance(cell, Mapping) or not isinstance(cell.get("data"), Mapping):
        raise ValueError("the first entry has no 'data' dictionary")
    cycles = [
        (_cycle_number(key), _samples(table)) for key, table in cell["data"].items()
    ]
    return cycles, len(cycles)


def _cycle_number(key: object) -> int:
    if isinstance(key, bool) or not isinstance(key, Integral):
        raise ValueError(f"cycle number {key!r} is not an integer")
    return int(key)


def _samples(table: object) -> list[tuple]:
    if isinstance(table, pd.DataFrame) and table.index.empty:
        return []
    statuses = [
        text if isinstance(text, str) else None
        for text in _column(table, STATUS_COLUMN)
    ]
    numeric_columns = [
        pa.array(_column(table, name), pa.float64())
        .to_numpy(zero_copy_only=False)
        .tolist()
        for name in NUMBER_COLUMNS
    ]
    if any(len(values) != len(statuses) for values in numeric_columns):
        raise ValueError("a cycle's columns differ in length")
    return list(zip(statuses, *numeric_columns))


def _column(table: object, name: str):
    values = table.get(name) if isinstance(table, Mapping | pd.DataFrame) else None
    if not isinstance(values, list | tuple | np.ndarray | pd.Series):
        raise ValueError(f"a cycle lacks the column {name!r}")
    return values
