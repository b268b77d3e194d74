"""Tests that raw files convert to the same unified samples as their source tables."""

from collections import defaultdict
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from fadeline.plans import conversion, raw_audit, sql, streams
from tests import cell_files
from tests.awkward_tables import EdgeCaseTableGenerator
from tests.support import assert_same_rows, run_sql, collect_sorted_tuples, write_tables

MODIFICATION_TIME = datetime(2024, 1, 1)
COLUMNS = "sample_idx, cycle_number, time, voltage, current, charge_stage, capacity"


@pytest.fixture(scope="module")
def fleet(tmp_path_factory) -> tuple[str, Path]:
    """Return a data directory with its cells as inbox files, and a raw directory of those files."""
    tables = EdgeCaseTableGenerator(seed=2).build()
    logs = defaultdict(dict)
    batches = defaultdict(lambda: [[] for _ in range(10)])
    for file_id, line_no, *line in tables["control_log"]:
        logs[file_id][line_no] = line
    # Renumber the cycles, since files cannot have gaps in their cycle positions.
    cycles, tables["batch_cycles"] = {
        row[:3]: row[3:] for row in tables["batch_cycles"]
    }, []
    for (batch, index, _), vectors in cycles.items():
        tables["batch_cycles"].append(
            (batch, index, len(batches[batch][index]), *vectors)
        )
        batches[batch][index].append(vectors)

    files = {}
    for n, lines in logs.items():
        folder = ("Dataset_3_NCM_NCA_battery", "trial #2")[n % 2]
        files[n] = f"control/{folder}/{n}.csv", cell_files.make_csv_file(
            map(lines.get, sorted(lines))
        )
    for n, content in tables["status_cells"]:
        files[n] = f"status/{n}.pkl", cell_files.make_pickle_file(content)
    for n, content in tables["clock_cells"]:
        files[n] = f"clock/B/{n}.mat", cell_files.make_clock_file(content)
    for n, content in tables["operation_cells"]:
        files[n] = f"operation/G/{n}.mat", cell_files.make_operation_file(
            str(n), content
        )
    for n, (batch, cells) in enumerate(batches.items(), 100):
        files[n] = f"batch/{batch}.mat", cell_files.make_batch_file(cells)
    # Add deliberately corrupt files with valid cell file names.
    for n, path in enumerate(
        ["control/x/x.csv", "status/x.pkl", "clock/x/x.mat", "batch/x.mat"]
    ):
        files[200 + n] = path, b"rubbish"
    files[204] = "operation/x/no #bytes.mat", b""

    raw_dir = tmp_path_factory.mktemp("raw")
    for path, data in files.values():
        (raw_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (raw_dir / path).write_bytes(data)
    tables["source_files"] = [
        (n, path, MODIFICATION_TIME) for n, (path, _) in files.items()
    ]
    tables["inbox_files"] = [
        (n, path, MODIFICATION_TIME, data) for n, (path, data) in files.items()
    ]
    return write_tables(tmp_path_factory.mktemp("tables"), **tables), raw_dir


def query_expected_samples(data_dir: str, query: str):
    """Run `query` over the converted samples, using each cell name as the upload ID."""
    conversion_sql = sql.statement("file_per_cell_samples")
    samples_sql = f"SELECT *, cell_name::BIGINT AS upload_id FROM ({conversion_sql})"
    return run_sql(f"WITH samples AS MATERIALIZED ({samples_sql}) {query}", data_dir)


@pytest.mark.parametrize(
    "job, datasets, extra, rejected",
    [
        (
            conversion.convert_csv_files,
            "'control'",
            "",
            {"control/x/x.csv": b"rubbish"},
        ),
        (conversion.convert_pickle_files, "'status'", "", {"status/x.pkl": b"rubbish"}),
        (
            conversion.convert_mat_files,
            "'clock', 'operation'",
            "temperature, type",
            {"clock/x/x.mat": b"rubbish", "operation/x/no #bytes.mat": b""},
        ),
    ],
)
def test_converts_or_quarantines_uploads(
    spark, fleet, tmp_path, job, datasets, extra, rejected
):
    data_dir, _ = fleet
    query = f"SELECT upload_id, {COLUMNS}, {extra} FROM samples WHERE dataset IN ({datasets})"
    assert_same_rows(
        job(spark, data_dir, str(tmp_path)), query_expected_samples(data_dir, query)
    )
    quarantine = spark.read.parquet(str(tmp_path / "quarantine/files"))
    assert (
        dict(collect_sorted_tuples(quarantine, "file_path", "file_bytes")) == rejected
    )


def test_stream_converts_or_quarantines_uploads(spark, fleet, tmp_path):
    data_dir, _ = fleet
    query = """
        SELECT upload_id, cycle_number, count(*) AS n_samples,
               max(capacity) FILTER (charge_stage = 3) AS capacity
        FROM samples WHERE dataset IN ('control', 'status') GROUP BY ALL
    """
    actual = streams.stream_convert_inbox(spark, data_dir, str(tmp_path), deliveries=2)
    assert_same_rows(actual, query_expected_samples(data_dir, query))
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "quarantine")), "upload_id"
    ) == [(200,), (201,)]


def test_validation_matches_for_raw_folder_and_inbox_table(spark, fleet):
    from_table, from_folder = (
        raw_audit.validate_inbox_files(spark, str(folder)).drop("upload_id")
        for folder in fleet
    )
    assert_same_rows(from_folder, from_table)


@cell_files.skip_if_h5py_installed
def test_converts_raw_folder_with_all_five_layouts(spark, fleet, tmp_path):
    data_dir, raw_dir = fleet
    manifest = conversion.convert_raw_folder(spark, str(raw_dir), str(tmp_path))
    assert_same_rows(manifest, run_sql(sql.statement("convert_all_datasets"), data_dir))
    assert spark.read.parquet(str(tmp_path / "quarantine/raw_files")).count() == 5


def test_converts_selected_cell_from_custom_root(spark, tmp_path):
    (tmp_path / "lab/_old").mkdir(parents=True)
    csv_bytes = cell_files.make_csv_file(cell_files.make_valid_csv_rows(2))
    for name in ("x", "y"):
        (tmp_path / f"lab/_old/{name}.csv").write_bytes(csv_bytes)
    options = {"roots": [f"control={tmp_path}/lab"], "only": ["control/_old/x"]}
    manifest = conversion.convert_raw_folder(spark, str(tmp_path), **options)
    assert collect_sorted_tuples(manifest, "batch", "cell_name", "n_samples") == [
        ("_old", "x", 8)
    ]


def test_initial_conversion_avoids_hadoop_per_partition_overhead(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "control/lab").mkdir(parents=True)
    for name in ("x", "y"):
        csv_bytes = cell_files.make_csv_file(cell_files.make_valid_csv_rows(2))
        (tmp_path / f"control/lab/{name}.csv").write_bytes(csv_bytes)
    monkeypatch.delattr(DataFrameWriter, "partitionBy")
    manifest = conversion.convert_raw_folder(spark, str(tmp_path), datasets=["control"])
    assert collect_sorted_tuples(manifest, "cell_name", "n_samples") == [
        ("x", 8),
        ("y", 8),
    ]
