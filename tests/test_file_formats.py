"""Tests for decoder input validation. All files, including the corrupt ones, are synthetic."""

import os
import pickle
import struct
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings, strategies

from fadeline.files import list_files
from fadeline.sources import csv_files, csv_folder, mat_files, pickle_files, uploads
from fadeline.sources.batch_files import FIELDS, split_batch_files
from tests import cell_files
from tests.cell_files import (
    CSV_HEADER,
    MatStructArray,
    make_csv_file,
    make_valid_csv_rows,
    make_mat_file,
    make_pickle_file,
)
from tests.support import NAN, frame, table, collect_sorted_tuples

HEADER = ",".join(CSV_HEADER).encode()
CSV_LINE = b"1,0,3.7,500,500,0,1,0"

# Case name -> (file content, expected number of data rows or None if it must be rejected).
CSV_TEST_CASES = {
    "header only": (HEADER, 0),
    "mark, CRLF and empty lines": (
        b"\xef\xbb\xbf" + HEADER + b"\r\n\r\n" + CSV_LINE + b"\r\n\r\n",
        1,
    ),
    "quoted comma": (b"note," + HEADER + b'\n"a, ""b""",' + CSV_LINE, 1),
    "exponents and gaps": (HEADER + b'\n1.000E+000,+1e2,"3.7",NaN,,0,5.,0', 1),
    "no cycle number": (HEADER + b"\n" + CSV_LINE[1:], 1),
    "column missing": (HEADER.replace(b"time/s", b"Time/s") + b"\n" + CSV_LINE, None),
    "short line": (HEADER + b"\n" + CSV_LINE + b"\n1,0,3.7", None),
    "long line": (HEADER + b"\n" + CSV_LINE + b",0", None),
    "text among numbers": (
        HEADER + b"\n" + CSV_LINE.replace(b"3.7", b"OVERLOAD"),
        None,
    ),
    "number with a suffix": (HEADER + b"\n" + CSV_LINE.replace(b"3.7", b"3.7f"), None),
    "quoted line breaks": (
        b"note," + HEADER + (b'\n"' + b"more\n" * 9 + b'",' + CSV_LINE) * 3,
        3,
    ),
    "no bytes": (b"", None),
    "fractional cycle": (HEADER + b"\n0." + CSV_LINE, None),
    "Latin-1": (b"note," + HEADER + b"\n\xb0C," + CSV_LINE, None),
    "Latin-1 header": (b"\xb0C," + HEADER + b"\n0," + CSV_LINE, None),
}

SAMPLES = [("CC charge", 0.0, 3.0, 500.0, 0.0), (None, 5.0, 3.1, -500.0, 1.0)]
TIMESTAMPED_CYCLE = (["2024-01-01,00:00:00"], [3.7], [1.0], [25.0], [0.0])


def validate_files(files: list[tuple[str, bytes]]) -> list[tuple]:
    rows = [
        (n, path, datetime(2024, 1, 1), data) for n, (path, data) in enumerate(files)
    ]
    results = uploads.validate_uploads(table("inbox_files", rows))
    results = collect_sorted_tuples(
        results, "upload_id", "status", "n_records", "reason"
    )
    assert all(
        (status == "rejected") == bool(reason) for _, status, _, reason in results
    )
    return [(status, n_records) for _, status, n_records, _ in results]


def test_validates_csv_uploads():
    expected = [
        ("rejected" if n is None else "accepted", n) for _, n in CSV_TEST_CASES.values()
    ]
    assert (
        validate_files([("a.csv", data) for data, _ in CSV_TEST_CASES.values()])
        == expected
    )


@pytest.mark.parametrize("split_bytes", [16, 1 << 20])
def test_csv_folder_validation_matches_upload_validation(spark, tmp_path, split_bytes):
    for name, (data, _) in CSV_TEST_CASES.items():
        (tmp_path / name).write_bytes(data)
    lines, errors = csv_folder.read_logs(list_files(spark, str(tmp_path)), split_bytes)
    lines = collect_sorted_tuples(lines, "file_path")
    errors = collect_sorted_tuples(errors, "file_path")
    for name, (_, n_lines) in CSV_TEST_CASES.items():
        assert ((name,) in errors, lines.count((name,))) == (
            n_lines is None,
            n_lines or 0,
        ), name


def test_csv_reader_preserves_line_order_across_splits(spark, tmp_path):
    lines = make_valid_csv_rows(200)
    reordered_csv = make_csv_file([line[::-1] for line in lines], CSV_HEADER[::-1])
    (tmp_path / "a+b #1%41.csv").write_bytes(reordered_csv)
    expected = [("a+b #1%41.csv", line_no, *line) for line_no, line in enumerate(lines)]
    assert (
        collect_sorted_tuples(
            csv_folder.read_logs(list_files(spark, str(tmp_path)), 2000)[0]
        )
        == expected
    )


def test_resolves_csv_columns_by_name():
    columns, _ = csv_files.decode_log(
        make_csv_file([range(8)], CSV_HEADER[::-1]), "cell"
    )
    assert [values[0] for values in columns.values()] == [7, 6, 5, 4, 3, 2, 1, 0]


@pytest.mark.parametrize("as_table", [dict, pd.DataFrame])
def test_pickled_lists_and_dataframes_decode_to_same_samples(as_table):
    cycles = [(4, SAMPLES), (2, [])]
    assert pickle_files.decode_cell(make_pickle_file(cycles, as_table), "cell") == (
        cycles,
        2,
    )


@pytest.mark.parametrize("protocol", range(6))
@pytest.mark.parametrize(
    "types", [{}, {"Status": "category"}, {"Status": "string"}, {"Time (s)": "Float64"}]
)
def test_decodes_dataframes_across_pickle_protocols_and_dtypes(protocol, types):
    unused_columns = {
        "at": pd.to_datetime(["2024-01-01", None]),
        "n": pd.array([1, None], "Int64"),
    }
    cycle = (
        pd.DataFrame(SAMPLES, columns=cell_files.PICKLE_COLUMNS)
        .astype(types)
        .assign(**unused_columns)
    )
    data = pickle.dumps({"cell": {"data": {1: cycle, 2: cycle[:0]}}}, protocol)
    assert pickle_files.decode_cell(data, "cell") == ([(1, SAMPLES), (2, [])], 2)


def test_read_uploads_includes_hidden_and_oversized_files(spark, tmp_path):
    (tmp_path / "_old/a/b").mkdir(parents=True)
    for name in ("a.pkl", "_b.pkl", ".c.pkl", "_old/a/b/d.pkl"):
        (tmp_path / name).write_bytes(make_pickle_file([(1, SAMPLES)]))
    for name in ("huge.mat", "huge.pkl"):
        with open(tmp_path / name, "wb") as sparse_file:
            sparse_file.truncate(3 << 30)
    results = uploads.validate_uploads(uploads.read_uploads(spark, str(tmp_path)))
    assert collect_sorted_tuples(results.selectExpr("status", "n_bytes > 2e9")) == [
        *[("accepted", False)] * 4,
        ("rejected", True),
        ("skipped", True),
    ]


def test_pickle_decoder_blocks_code_execution(tmp_path):
    class Payload:
        def __reduce__(self):
            return os.mkdir, (str(tmp_path / "created"),)

    # The payload is a harmless stand-in for malicious code.
    assert validate_files([("a.pkl", pickle.dumps(Payload()))]) == [("rejected", None)]
    assert not (tmp_path / "created").exists()


def test_validates_pickle_layouts():
    valid_cell = pickle.loads(make_pickle_file([(1, SAMPLES)]))
    columns = valid_cell["cell"]["data"][1]

    def serialize_cycles(cycles):
        return pickle.dumps({"cell": {"data": cycles}})

    malformed = [
        pickle.dumps(valid_cell)[:-9],
        pickle.dumps({}),
        pickle.dumps({"notes": "first", **valid_cell}),
        serialize_cycles({"1": columns}),
        serialize_cycles({2**40: columns}),
        serialize_cycles({1: columns | {"Time (s)": [0.0]}}),
        serialize_cycles({1: columns | {"Time (s)": ["0", "5"]}}),
        serialize_cycles({1: columns | {"Status": "ab"}}),
    ]
    files = [
        ("a.pkl", data)
        for data in (pickle.dumps({**valid_cell, "notes": "second"}), *malformed)
    ]
    assert validate_files(files) == [
        ("accepted", 1),
        *[("rejected", None)] * len(malformed),
    ]


def test_validates_mat_layouts():
    clock_file = cell_files.make_clock_file([TIMESTAMPED_CYCLE, None])
    impedance_file = make_mat_file(
        {"c.1": {"cycle": MatStructArray([{"type": "impedance", "data": "anything"}])}}
    )
    expected_by_file = {
        ("clock/B/c.mat", clock_file): ("accepted", 2),
        ("clock/B/c.mat", clock_file[:-5]): ("rejected", None),
        ("clock/B/c.mat", b"plain text"): ("rejected", None),
        ("clock/B/c.mat", make_mat_file({"data": {"system_time": ()}})): (
            "rejected",
            None,
        ),
        ("operation/G/c.1.mat", impedance_file): ("accepted", 1),
        ("operation/G/renamed.mat", impedance_file): ("rejected", None),
        ("clock/B/c.MAT", clock_file): ("skipped", None),
        ("batch/c.mat", clock_file): ("skipped", None),
    }
    assert validate_files(list(expected_by_file)) == list(expected_by_file.values())


@settings(deadline=None, database=None, derandomize=True)
@given(share=strategies.floats(0, 1, exclude_max=True))
def test_rejects_binary_file_truncated_at_any_offset(share):
    operation_file = cell_files.make_operation_file("c", [("charge", ([0.0],) * 4)])
    for decode, data in [
        (pickle_files.decode_cell, make_pickle_file([(1, SAMPLES)])),
        (mat_files.decode_clock_cell, cell_files.make_clock_file([TIMESTAMPED_CYCLE])),
        (mat_files.decode_operation_cell, operation_file),
    ]:
        with pytest.raises(
            (ValueError, EOFError, pickle.UnpicklingError, struct.error)
        ):
            decode(data[: int(share * (len(data) - 1))], "c")


def test_decodes_mat_values_stored_in_narrower_dtype():
    readings = dict.fromkeys(cell_files.OPERATION_FIELDS, np.array([0, 200], "u1"))
    data = make_mat_file(
        {"c": {"cycle": MatStructArray([{"type": "charge", "data": readings}])}}
    )
    [operation], _ = mat_files.decode_operation_cell(data, "c")
    assert operation["readings"]["time_s"].tolist() == [0.0, 200.0]


@cell_files.skip_if_h5py_installed
def test_batch_files_are_split_into_cycles(tmp_path):
    def make_cycle(length):
        return [
            [float(10 * field + idx) for idx in range(length)] for field in range(6)
        ]

    cells = [[make_cycle(n) for n in (3, 0, 7, 13, 1)], [], [[[NAN]] * 6]]
    data = cell_files.make_batch_file(cells)
    contents = {
        "good #1": data,
        "cut": data[:-40],
        "single": cell_files.make_batch_file([[make_cycle(2)]]),
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    files = frame(
        "batch string, location string", [(n, f"file:{tmp_path / n}") for n in contents]
    )

    cycles_df = split_batch_files(files, cycles_per_task=2).cache()
    assert collect_sorted_tuples(cycles_df.where("reason IS NOT NULL"), "batch") == [
        ("cut",)
    ]
    assert collect_sorted_tuples(
        cycles_df.where("reason IS NULL"), "batch", "cell_index", "cycle_pos", *FIELDS
    ) == [
        *[
            ("good #1", 0, cycle_pos, *vectors)
            for cycle_pos, vectors in enumerate(cells[0])
        ],
        ("good #1", 2, 0, *[[None]] * 6),
        ("single", 0, 0, *make_cycle(2)),
    ]
