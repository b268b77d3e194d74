"""Decoder for the per-cell CSV logs of the `control` dataset."""

import numpy as np
import pyarrow as pa
from pyarrow import csv

# Maps output column names to the cycler's CSV header names.
HEADERS = {
    "cycle_number": "cycle number",
    "time_s": "time/s",
    "ecell_v": "Ecell/V",
    "current_ma": "<I>/mA",
    "control_ma": "control/mA",
    "control_v": "control/V",
    "q_charge_mah": "Q charge/mA.h",
    "q_discharge_mah": "Q discharge/mA.h",
}
MISSING_VALUES = ("", "NaN")

CONTENT_TYPE = f"struct<{', '.join(f'{name}:array<double>' for name in HEADERS)}>"


def decode_log(data: bytes, stem: str) -> tuple[dict[str, np.ndarray], int]:
    """Parse a CSV log and return its column arrays in line order, along with the row count."""
    # Append a newline so that a header-only file can be parsed.
    csv_bytes = (data.decode("utf-8-sig") + "\n").encode()
    table = csv.read_csv(
        pa.py_buffer(csv_bytes),
        csv.ReadOptions(use_threads=False, block_size=len(csv_bytes) + 1),
        csv.ParseOptions(newlines_in_values=True),
        csv.ConvertOptions(
            include_columns=list(HEADERS.values()),
            column_types=dict.fromkeys(HEADERS.values(), pa.float64()),
            null_values=list(MISSING_VALUES),
        ),
    )
    columns = {name: table[header].to_numpy() for name, header in HEADERS.items()}

    cycle_numbers = columns["cycle_number"][np.isfinite(columns["cycle_number"])]
    if np.any(cycle_numbers != np.floor(cycle_numbers)) or np.any(
        np.abs(cycle_numbers) > np.iinfo(np.int32).max
    ):
        raise ValueError("a cycle number is fractional or too large")
    return columns, table.num_rows
