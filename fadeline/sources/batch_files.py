"""Read the multi-cell MAT files of the `batch` dataset into one row per cycle.

These files are gigabytes in size, so no task reads one in full. The work fans out in three stages
separated by shuffles: files to cells, cells to cycle ranges, and cycle ranges to measurement
vectors. Each stage opens the file in shared storage and reads only the parts it needs.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame

from fadeline import workspace
from fadeline.files import flat_map_rows, open_file
from fadeline.schema import conform_to_schema
from fadeline.sources import hdf5
from fadeline.sources.tables import TABLE_COLUMNS

# Maps the array columns of `batch_cycles` to their MAT field names.
FIELDS = {
    "t_min": "t",
    "voltage_v": "V",
    "current_a": "I",
    "temperature_c": "T",
    "qc_ah": "Qc",
    "qd_ah": "Qd",
}

_WORK_COLUMNS = {
    "file_id": "bigint",
    "location": "string",
    "batch": "string",
    "cell_index": "bigint",
    "cycle_pos": "bigint",
    "reason": "string",
}


def split_batch_files(
    files: DataFrame, cycles_per_task: int = 256, open_root: Callable = hdf5.open_root
) -> DataFrame:
    """Read the files identified by `file_id`, `location` and `batch` into `batch_cycles` rows.

    NaN becomes null. An unreadable file, cell or cycle range produces one row with an error `reason`.
    `open_root` takes an open binary file and returns its root group, like `h5py.File`.
    """

    def list_cells(root, item: dict) -> list[dict]:
        return [
            {"cell_index": index}
            for index in range(len(_elements(root["batch"]["cycles"])))
        ]

    def list_cycle_ranges(root, item: dict) -> list[dict]:
        n_cycles = len(_cycle_fields(root, item["cell_index"])["current_a"])
        return [{"cycle_pos": start} for start in range(0, n_cycles, cycles_per_task)]

    def read_cycle_range(root, item: dict) -> list[dict]:
        fields = _cycle_fields(root, item["cell_index"])
        start = item["cycle_pos"]
        return [
            {
                "cycle_pos": pos,
                **{name: _read_vector(root, fields[name][pos]) for name in FIELDS},
            }
            for pos in range(
                start, min(start + cycles_per_task, len(fields["current_a"]))
            )
        ]

    def fan_out(
        work_items: DataFrame, read_fn: Callable, columns: dict[str, str]
    ) -> DataFrame:
        repartitioned_df = workspace.repartition_by_keys(
            work_items, "location", "cell_index", "cycle_pos"
        )
        return flat_map_rows(
            repartitioned_df,
            lambda item: [_read_work_item(item, read_fn, open_root)],
            columns,
        )

    cells = fan_out(conform_to_schema(files, _WORK_COLUMNS), list_cells, _WORK_COLUMNS)
    cycle_ranges = fan_out(cells, list_cycle_ranges, _WORK_COLUMNS)
    return fan_out(
        cycle_ranges, read_cycle_range, _WORK_COLUMNS | TABLE_COLUMNS["batch_cycles"]
    )


def _read_work_item(
    item: dict, read_fn: Callable[..., list[dict]], open_root: Callable
) -> list[dict]:
    """Return the rows `read_fn` produces for a work item, or the item with a `reason` on failure."""
    if item["reason"]:
        return [item]
    try:
        with open_file(item["location"]) as file, open_root(file) as root:
            return [item | row for row in read_fn(root, item)]
    except OSError:
        # A storage error does not mean the file is corrupt. Re-raise so Spark retries the task.
        raise
    except Exception as error:
        return [item | {"reason": f"{type(error).__name__}: {error}"}]


def _cycle_fields(root, cell_index: int) -> dict[str, np.ndarray | list]:
    """Map each array column to its elements in the given cell, one per cycle."""
    cell = _dereference(root, _elements(root["batch"]["cycles"])[cell_index])
    is_struct = getattr(cell, "dtype", None) is None
    return {
        name: _elements(cell[field]) if is_struct else []
        for name, field in FIELDS.items()
    }


def _elements(field) -> np.ndarray | list:
    """Return a field's elements: object references for a struct array, the value for a scalar struct.

    References stay in a NumPy array because each cycle range of a long cell resolves only a few.
    """
    dtype = getattr(field, "dtype", None)
    return field[()].ravel() if dtype is not None and dtype.kind in "OV" else [field]


def _dereference(root, element):
    is_reference = isinstance(element, np.void) or not hasattr(element, "__getitem__")
    return root[element] if is_reference else element


def _read_vector(root, element) -> np.ndarray:
    """Read one measurement vector of a cycle. MATLAB stores an empty array as its integer dimensions."""
    array = _dereference(root, element)
    return array[()].ravel().astype(float) if array.dtype.kind == "f" else np.empty(0)
