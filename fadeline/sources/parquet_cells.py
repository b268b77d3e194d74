"""Read existing per-cell Parquet files, which have varying schemas and are identified only by path."""

from collections.abc import Iterator, Mapping
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, element_at, lit, size, split, substr, when

from fadeline import files, workspace
from fadeline.functions import paths
from fadeline.schema import CELL_NAME_COLUMNS, SAMPLE_COLUMNS
from fadeline.sources.listing import SINGLE_BATCH

_SUFFIX = ".parquet"
_GROUP_COLUMNS = CELL_NAME_COLUMNS | {
    "location": "string",
    "group": "int",
    "first_row": "bigint",
}


def read_cell_files(
    spark: SparkSession,
    root: str,
    columns: Mapping[str, str] = SAMPLE_COLUMNS,
    escaped_names: bool = False,
) -> DataFrame:
    """Read `<root>/<dataset>/[<batch>/]<cell>.parquet` as one table with the given `columns`.

    Cell names come from the path and `sample_idx` from the row's position in its file. Each row
    group is read and cast independently, so files may have different columns and types. Set
    `escaped_names` if each path segment was written as `<column>=<percent-encoded name>`.
    """

    def read_row_group(item: dict) -> Iterator[pa.Table]:
        with files.open_file(item["location"]) as file:
            parquet_file, row_offset = pq.ParquetFile(file), item["first_row"]
            selected_cols = [
                name for name in parquet_file.schema_arrow.names if name in columns
            ]
            for batch in parquet_file.iter_batches(
                row_groups=[item["group"]], columns=selected_cols
            ):
                arrays = {
                    name: _nan_to_null_for_integers(batch[name], columns[name])
                    for name in selected_cols
                }
                yield pa.table(
                    arrays
                    | {"sample_idx": np.arange(row_offset, row_offset + len(batch))}
                )
                row_offset += len(batch)

    cell_files = _parse_cell_paths(files.list_files(spark, root), escaped_names)
    row_groups = files.flat_map_rows(
        workspace.repartition_by_keys(cell_files, "location"),
        _row_groups,
        _GROUP_COLUMNS,
    )
    schema = {**CELL_NAME_COLUMNS, "sample_idx": "bigint", **columns}
    return files.flat_map_rows(
        workspace.repartition_by_keys(row_groups, "location", "group"),
        read_row_group,
        schema,
    )


def _row_groups(item: dict) -> Iterator[list[dict]]:
    with files.open_file(item["location"]) as file:
        footer = pq.read_metadata(file)
    row_counts = [
        footer.row_group(index).num_rows for index in range(footer.num_row_groups)
    ]
    group_offsets = zip(range(len(row_counts)), accumulate(row_counts, initial=0))
    yield [
        item | {"group": index, "first_row": row_offset}
        for index, row_offset in group_offsets
    ]


def _nan_to_null_for_integers(values: pa.Array, sql_type: str) -> pa.Array:
    """Replace non-finite floats with null for integer columns, since pandas uses NaN for missing values."""
    if pa.types.is_floating(values.type) and sql_type.endswith("int"):
        return pc.if_else(pc.is_finite(values), values, None)
    return values


def _parse_cell_paths(listing: DataFrame, escaped_names: bool) -> DataFrame:
    segments = split(paths.remove_suffix(col("file_path"), _SUFFIX), "/")

    def parse_segment(column: str, position: int) -> Column:
        segment = element_at(segments, position)
        return (
            paths.percent_decode(substr(segment, lit(len(column) + 2)))
            if escaped_names
            else segment
        )

    return listing.where(
        col("file_path").endswith(_SUFFIX) & (size(segments) > 1)
    ).select(
        "location",
        parse_segment("dataset", 1).alias("dataset"),
        when(size(segments) > 2, parse_segment("batch", -2))
        .otherwise(SINGLE_BATCH)
        .alias("batch"),
        parse_segment("cell_name", -1).alias("cell_name"),
    )
