"""Tests that control log conversion does not depend on how the files are split."""

from dataclasses import replace
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from fadeline.conversion.publish import publish
from fadeline.datasets import fleet
from fadeline.plans import sql
from fadeline.sources.tables import Tables
from tests.awkward_tables import EdgeCaseTableGenerator
from tests.support import assert_same_rows, run_sql, write_tables


def test_cycles_spanning_blocks_and_tasks_are_stored_complete_and_in_order(
    spark, tmp_path
):
    input_tables = EdgeCaseTableGenerator(seed=2).build()
    input_tables["control_log"] += input_tables["control_log"][::7]
    Random(0).shuffle(input_tables["control_log"])
    tables = Tables(spark, write_tables(tmp_path / "data", **input_tables))
    [logs] = fleet.from_tables(tables, ["control"])
    small_block_logs = replace(logs, lines_per_block=3, blocks_per_stretch=2)
    store = publish(spark, [small_block_logs], str(tmp_path))

    expected = run_sql(sql.statement("convert_control_logs"), tables.folder)
    assert_same_rows(store.read().select(*expected.column_names), expected)
    files_per_cell = [
        sorted(cell_dir.glob("*.parquet"))
        for cell_dir in Path(store.root).glob("*/*/*")
    ]
    assert max(map(len, files_per_cell)) > 2
    for files in files_per_cell:
        indices = [
            idx
            for file in files
            for idx in pq.read_table(file)["sample_idx"].to_pylist()
        ]
        assert indices == sorted(indices)


def test_empty_input_produces_no_samples(spark, tmp_path):
    [logs] = fleet.from_tables(Tables(spark, write_tables(tmp_path)), ["control"])
    assert logs.convert().collect() == []
