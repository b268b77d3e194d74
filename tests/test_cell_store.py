"""Tests for the cell store's partition layout and overwrite behaviour on reruns."""

from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit, nullif, raise_error, when

from fadeline.analytics.curves import capacity_fade
from fadeline.schema import CELL_NAMES, with_cell_id
from fadeline.sinks.cell_store import CellStore
from fadeline.sources.parquet_cells import read_cell_files
from tests.awkward_tables import EDGE_CASE_NAMES
from tests.support import frame, collect_sorted_tuples

BATCH = "2017-05-12"


@pytest.fixture
def store(spark, tmp_path) -> CellStore:
    return CellStore(spark, str(tmp_path / "not" / "yet there"))


def samples(**sizes: int):
    schema = "dataset string, batch string, cell_name string, sample_idx bigint, charge_stage int"
    rows = [
        ("d", BATCH, name, n, 3) for name, size in sizes.items() for n in range(size)
    ]
    return frame(schema, rows[::-1])


def list_cell_files(store: CellStore, cell_name: str) -> list[Path]:
    return sorted(Path(store.folder("d", BATCH, cell_name)).glob("*.parquet"))


def test_edge_case_names_round_trip_in_separate_partitions(store):
    names = [
        *EDGE_CASE_NAMES,
        "",
        "..",
        "a/b",
        "a:b",
        "电" * 200,
        "x" * 91,
        "__HIVE_DEFAULT_PARTITION__",
    ]
    store.write(samples(**dict.fromkeys(names, 1)))
    assert collect_sorted_tuples(store.read(), *CELL_NAMES) == [
        ("d", BATCH, name) for name in sorted(names)
    ]
    for name in names:
        [file] = list_cell_files(store, name)
        assert pq.ParquetFile(file).read()["cell_name"].to_pylist() == [name]


def test_reading_one_cell_scans_only_its_partition(store):
    store.write(samples(a=2, b=3))
    cell_df = store.read("d", BATCH, "a")
    assert (cell_df.count(), len(cell_df.inputFiles())) == (2, 1)
    assert store.read("d", "unknown").isEmpty()


def test_splits_only_oversized_cells_and_preserves_sample_order(spark, tmp_path):
    store = CellStore(spark, str(tmp_path), samples_per_file=100)
    store.write(samples(small=100, huge=2000).repartition(5))
    assert (
        len(list_cell_files(store, "small")) == 1 < len(list_cell_files(store, "huge"))
    )
    assert len(list_cell_files(store, "huge")) > 4
    for name, size in (("small", 100), ("huge", 2000)):
        assert list(pd.read_parquet(store.folder("d", BATCH, name)).sample_idx) == list(
            range(size)
        )


def test_rerun_overwrites_or_truncates_only_target_cells(store):
    store.write(samples(**{"shrinks": 5, "#empties": 5, "untouched": 5}))
    original_files = list_cell_files(store, "untouched")
    target_cells = samples(**{"shrinks": 1, "#empties": 1, "never filled": 1})
    for _ in range(2):
        store.write(samples(shrinks=2), target_cells)
        row_counts = store.read().groupBy("cell_name").count()
        assert collect_sorted_tuples(row_counts) == [("shrinks", 2), ("untouched", 5)]
    assert list_cell_files(store, "untouched") == original_files
    assert not list_cell_files(store, "never filled")
    truncated = pd.read_parquet(store.folder("d", BATCH, "#empties"))
    assert truncated.empty and "sample_idx" in truncated


def test_initial_write_bypasses_hadoop_writer_and_rerun_reuses_partitions(
    store, monkeypatch
):
    nullable_name = nullif("cell_name", lit("unnamed"))
    df = samples(**dict.fromkeys([*EDGE_CASE_NAMES, "unnamed"], 3)).withColumn(
        "cell_name", nullable_name
    )
    with monkeypatch.context() as patch:
        patch.delattr(DataFrameWriter, "parquet")
        store.write(df)
    initial_rows = collect_sorted_tuples(store.read())
    initial_files = set(Path(store.root).rglob("*.parquet"))
    store.write(df, df)
    rewritten_files = set(Path(store.root).rglob("*.parquet"))
    assert (
        collect_sorted_tuples(store.read()) == initial_rows
        and len(initial_rows) == df.count()
    )
    assert {file.parent for file in initial_files} == {
        file.parent for file in rewritten_files
    }
    assert not initial_files & rewritten_files


def test_failed_initial_write_leaves_no_partial_output(store):
    df = samples(a=3, b=3, c=3).repartition(8, "cell_name")
    voltage = when(col("cell_name") == "c", raise_error("unreadable")).otherwise(3.0)
    with pytest.raises(Exception, match="unreadable"):
        store.write_gathered(df.withColumn("voltage", voltage))
    assert not Path(store.root).exists()


def test_stored_samples_can_be_analysed(store):
    store.write(samples(a=2, b=3))
    assert capacity_fade(with_cell_id(store.read())).count() == 2


def test_read_cell_files_derives_cell_names_from_paths(spark, tmp_path):
    files = {
        "control/B 1/#1.5+%41.parquet": {
            "cycle_number": [2.0, 1.0],
            "voltage": [3.0, 4.0],
        },
        "control/B 1/warm.parquet": {"temperature": [45.0], "cycle_number": [1.0]},
        "control/B 1/_whole.parquet": {"cycle_number": [3]},
        "status/007.parquet": {"cycle_number": [9]},
    }
    for path, columns in files.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(pd.DataFrame(columns).to_parquet())
    df = read_cell_files(spark, str(tmp_path))
    assert collect_sorted_tuples(
        df, *CELL_NAMES, "sample_idx", "cycle_number", "voltage", "temperature"
    ) == [
        ("control", "B 1", "#1.5+%41", 0, 2, 3.0, None),
        ("control", "B 1", "#1.5+%41", 1, 1, 4.0, None),
        ("control", "B 1", "_whole", 0, 3, None, None),
        ("control", "B 1", "warm", 0, 1, None, 45.0),
        ("status", "all", "007", 0, 9, None, None),
    ]
