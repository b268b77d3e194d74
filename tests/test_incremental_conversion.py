"""Tests for resumed, repeated and incremental conversions."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from fadeline.conversion.publish import get_cell_store
from fadeline.conversion.reexports import ReexportStore
from fadeline.conversion.resume import ResumableConversion
from fadeline.datasets import fleet
from fadeline.plans import sql
from fadeline.plans.conversion import convert_all_datasets, replace_reexported_cells
from fadeline.sources.tables import Tables
from tests.awkward_tables import EdgeCaseTableGenerator
from tests.cell_files import make_csv_file, make_valid_csv_rows, make_pickle_file
from tests.support import (
    assert_same_rows,
    run_sql,
    table,
    collect_sorted_tuples,
    write_tables,
)


def list_sample_files(output_dir: Path) -> set[Path]:
    return set((output_dir / "samples").rglob("*.parquet"))


def test_resumed_conversion_matches_uninterrupted_run(spark, awkward_dir, tmp_path):
    [dataset] = fleet.from_tables(Tables(spark, awkward_dir), ["status"])
    conversion = ResumableConversion(spark, str(tmp_path))
    store = get_cell_store(spark, str(tmp_path))
    is_first_cell = col("cell_name") == "007"

    assert conversion.run([dataset], where=is_first_cell) == 1
    completed_files = list_sample_files(tmp_path)
    # Simulate partial output from an interrupted run.
    store.write(
        dataset.convert()
        .filter(~is_first_cell)
        .withColumn("voltage", lit(0.0))
        .limit(5)
    )

    assert conversion.run([dataset], cells_per_wave=3) == dataset.cells().count() - 1
    assert completed_files < list_sample_files(tmp_path)
    assert_same_rows(store.read().select(dataset.convert().columns), dataset.convert())

    all_files = list_sample_files(tmp_path)
    assert conversion.run([dataset]) == 0
    assert list_sample_files(tmp_path) == all_files


def test_full_rerun_clears_stale_cells(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "output")
    initial_cells = convert_all_datasets(spark, awkward_dir, output_dir).collect()
    for cell in initial_cells:
        files = list(
            Path(get_cell_store(spark, output_dir).folder(*cell[:3])).glob("*.parquet")
        )
        assert len(files) == 1
        indices_by_file = [
            pq.ParquetFile(file).read()["sample_idx"].to_pylist() for file in files
        ]
        assert all(indices == sorted(indices) for indices in indices_by_file)

    updated_tables = EdgeCaseTableGenerator(seed=1).build()
    updated_tables["control_log"], updated_tables["clock_cells"] = (
        [],
        updated_tables["clock_cells"][:2],
    )
    data_dir = write_tables(tmp_path / "changed", **updated_tables)
    expected = run_sql(sql.statement("convert_all_datasets"), data_dir)
    assert expected.num_rows < len(initial_cells)
    assert_same_rows(convert_all_datasets(spark, data_dir, output_dir), expected)


def make_upload(upload_id: int, name: str, day: int, n_cycles: int | None) -> tuple:
    samples = [("discharge", time, 3.0, -500.0, 1.0) for time in (0.0, 1.0)]
    # n_cycles=None produces a corrupt file.
    content = (
        b"?"
        if n_cycles is None
        else make_pickle_file((n + 1, samples) for n in range(n_cycles))
    )
    return upload_id, f"{name}.pkl", datetime(2024, 1, day), content


CELL_NAMES = ["broken", "empty", "old", "short", "tie"]
INITIAL_UPLOADS = [make_upload(n, name, 10, 3) for n, name in enumerate(CELL_NAMES)]
INCREMENTAL_UPLOADS = [
    make_upload(5, "broken", 11, None),
    make_upload(6, "empty", 11, 0),
    make_upload(7, "old", 9, 5),
    make_upload(8, "short", 11, 1),
    make_upload(9, "tie", 10, 2),
]
EXPECTED_ROWS = [
    ("broken.pkl", 0, 1, 6, 3, 3),
    ("empty.pkl", 6, 2, 0, 0, None),
    ("old.pkl", 2, 2, 6, 3, 3),
    ("short.pkl", 8, 2, 2, 1, 1),
    ("tie.pkl", 9, 2, 4, 2, 2),
]


def test_latest_readable_version_overwrites_entire_cell(spark, tmp_path):
    store = ReexportStore(spark, str(tmp_path), layouts=["status"])
    store.apply(table("inbox_files", INITIAL_UPLOADS))
    initial_files = list_sample_files(tmp_path)
    store.apply(table("inbox_files", INCREMENTAL_UPLOADS))
    final_files = list_sample_files(tmp_path)
    assert len(initial_files & final_files) == 2

    store.apply(table("inbox_files", INCREMENTAL_UPLOADS))
    assert list_sample_files(tmp_path) == final_files
    assert collect_sorted_tuples(store.report()) == EXPECTED_ROWS


@pytest.mark.parametrize("deliveries", [1, 2])
def test_result_is_independent_of_batch_count(spark, tmp_path, deliveries):
    csv_upload = (
        10,
        "z.csv",
        datetime(2024, 1, 1),
        make_csv_file(make_valid_csv_rows(2)),
    )
    data_dir = write_tables(
        tmp_path, inbox_files=[*INITIAL_UPLOADS, *INCREMENTAL_UPLOADS, csv_upload]
    )
    report = replace_reexported_cells(spark, data_dir, deliveries=deliveries)
    assert collect_sorted_tuples(report) == [*EXPECTED_ROWS, ("z.csv", 10, 1, 8, 2, 2)]
