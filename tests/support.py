"""Shared test data builders and assertion helpers."""

from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fadeline.schema import SAMPLE_COLUMNS, to_ddl
from fadeline.sources.tables import TABLE_COLUMNS

NAN, INF = float("nan"), float("inf")


def make_arrow_table(schema: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table from tuples or dictionaries, filling missing columns with null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    names = arrow_schema.names
    records = [
        row if isinstance(row, Mapping) else dict(zip(names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(schema: str, rows: Iterable[Mapping | Sequence]) -> DataFrame:
    return SparkSession.active().createDataFrame(make_arrow_table(schema, rows), schema)


def table(name: str, rows: Iterable[Mapping | Sequence]) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return frame(to_ddl(TABLE_COLUMNS[name]), rows)


def write_tables(folder: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    """Write all input tables to `folder` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, columns in TABLE_COLUMNS.items():
        pq.write_table(
            make_arrow_table(to_ddl(columns), tables.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def create_single_cell_df(columns: str, *cycles: Sequence) -> DataFrame:
    """Create samples for cell 1 from one list per cycle, reversed to expose ordering bugs.

    `columns` holds space-separated column names. With a single column, the lists hold scalars.
    """
    names = columns.split()
    readings = [
        (cycle_number, *(values if len(names) > 1 else [values]))
        for cycle_number, cycle in enumerate(cycles, 1)
        for values in cycle
    ]
    types = SAMPLE_COLUMNS | {"status_text": "string", "cell_id": "bigint"}
    ordered_columns = ["cell_id", "sample_idx", "cycle_number", *names]
    schema = to_ddl({name: types.get(name, "double") for name in ordered_columns})
    return frame(schema, [(1, index, *row) for index, row in enumerate(readings)][::-1])


def collect_column(df: DataFrame, column: str, order: str = "sample_idx") -> list:
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[order])]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(statement: str, data_dir: Path | str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in TABLE_COLUMNS:
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and small float errors."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    scalar_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in scalar_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_list(left.type):
            assert left.to_pylist() == right.to_pylist(), name
            continue
        assert left.type == right.type, name
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(right.is_null()), name
            np.testing.assert_allclose(
                left.to_numpy(), right.to_numpy(), 1e-9, 1e-9, err_msg=name
            )
        else:
            assert left.equals(right), name
