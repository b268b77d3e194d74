"""List and open files inside Spark tasks.

Spark's built-in file sources ignore names starting with `_` or `.`, skip empty files, have a 2 GiB
size limit and index every path on the driver, which makes them unsuitable for laboratory folders.
"""

import io
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fadeline import folders, workspace
from fadeline.schema import conform_to_schema, to_ddl

FILE_COLUMNS = {
    "file_path": "string",
    "location": "string",
    "modified_at": "timestamp_ntz",
    "n_bytes": "bigint",
}

# Folders down to this depth are repartitioned across tasks; deeper ones are listed recursively by
# the task that finds them.
_SHARED_LEVELS = 2
_ROWS_PER_BATCH = 4096


def resolve(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    return FileSystem.from_uri(
        quote(location, safe="/:@").replace("s3a://", "s3://", 1)
    )


def open_file(location: str) -> io.BufferedReader:
    """Open a file for random-access reading."""
    file_system, path = resolve(location)
    return io.BufferedReader(file_system.open_input_file(path))


def entries(location: str) -> list[FileInfo]:
    """List a folder's direct children, or return an empty list if it does not exist."""
    file_system, path = resolve(location)
    return file_system.get_file_info(FileSelector(path, allow_not_found=True))


def flat_map_rows(
    df: DataFrame, func: Callable[[dict], Iterable], columns: Mapping[str, str]
) -> DataFrame:
    """Flat-map each row through `func`, which yields lists of rows or Arrow tables."""
    schema = to_arrow_schema(StructType.fromDDL(to_ddl(columns)))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            for chunk in func(row):
                if isinstance(chunk, list):
                    struct_array = pa.array(chunk, pa.struct(schema), from_pandas=True)
                    yield pa.RecordBatch.from_struct_array(struct_array)
                else:
                    yield from _conform_to_schema(chunk, row, schema).to_batches()

    return df.mapInArrow(map_batches, to_ddl(columns))


def list_files(spark: SparkSession, roots: str | Mapping[str, str]) -> DataFrame:
    """List files recursively into a materialized table of `FILE_COLUMNS`, with UTC timestamps.

    `file_path` is relative to the root folder. To list several roots, pass a mapping from
    `file_path` prefix to folder. A missing folder is treated as empty.
    """
    root_map = {"": roots} if isinstance(roots, str) else roots
    locations = [folders.qualify_path(spark, root) for root in root_map.values()]
    listing = spark.createDataFrame(
        pa.table({"file_path": list(root_map), "location": locations})
    )
    listing = conform_to_schema(listing, FILE_COLUMNS)
    for _ in range(_SHARED_LEVELS):
        listing = flat_map_rows(
            listing, lambda row: _batched(_list_entries(row, False)), FILE_COLUMNS
        )
        listing = workspace.repartition_by_keys(listing, "location")
    listing = flat_map_rows(
        listing, lambda row: _batched(_list_entries(row, True)), FILE_COLUMNS
    )
    return workspace.materialize_table(listing)


def content(location: Column) -> Column:
    """Read each file's bytes, one file at a time. A null location returns null."""

    def read_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for uri in (uri for batch in batches for uri in batch.to_pylist()):
            if uri is None:
                yield pa.nulls(1, pa.binary())
            else:
                with open_file(uri) as file:
                    yield pa.array([file.read()], pa.binary())

    return arrow_udf(read_files, "binary")(location)


def list_folder_entries(folder: Column) -> Column:
    """List the names of each folder's direct children at the time the column is evaluated."""

    def list_names(locations: pa.Array) -> pa.Array:
        names = [
            [entry.base_name for entry in entries(uri)] for uri in locations.to_pylist()
        ]
        return pa.array(names, pa.list_(pa.string()))

    return arrow_udf(list_names, "array<string>").asNondeterministic()(folder)


def _conform_to_schema(table: pa.Table, input_row: dict, schema: pa.Schema) -> pa.Table:
    """Cast a table to `schema`, filling missing columns with values from `input_row`."""
    columns = [
        (
            table[field.name].cast(field.type)
            if field.name in table.column_names
            else pa.repeat(pa.scalar(input_row.get(field.name), field.type), len(table))
        )
        for field in schema
    ]
    return pa.table(columns, schema=schema)


def _list_entries(row: dict, recursive: bool) -> Iterator[dict]:
    """Yield a file row unchanged, or expand a folder row (null `n_bytes`) into its entries."""
    if row["n_bytes"] is not None:
        yield row
        return
    for entry in entries(row["location"]):
        child = {
            "file_path": f"{row['file_path']}/{entry.base_name}".removeprefix("/"),
            "location": f"{row['location']}/{entry.base_name}",
            "n_bytes": None,
        }
        if entry.is_file:
            yield child | {
                "modified_at": entry.mtime.replace(tzinfo=None),
                "n_bytes": entry.size,
            }
        elif entry.type == FileType.Directory:
            yield from _list_entries(child, True) if recursive else [child]


def _batched(rows: Iterator[dict]) -> Iterator[list[dict]]:
    while batch := list(islice(rows, _ROWS_PER_BATCH)):
        yield batch
