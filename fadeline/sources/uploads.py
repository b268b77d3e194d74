"""Distributed validation and decoding of raw cell files."""

from collections.abc import Callable, Collection, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, octet_length, when, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fadeline import files, folders, workspace
from fadeline.functions import paths
from fadeline.schema import to_ddl
from fadeline.sources import csv_files, mat_files, pickle_files
from fadeline.sources.tables import TABLE_COLUMNS, Tables

OTHER_FORMAT = "other"

# Each upload is a single binary value, which Spark and Arrow limit to just under 2 GiB.
MAX_FILE_BYTES = 2_000_000_000


class Layout(NamedTuple):
    """Path matching rules and decoder for one dataset's files.

    `decode` takes a file's bytes and stem, returns its content and record count, and raises if the
    file does not conform to the layout.
    """

    format: str
    path_prefix: str
    content_type: str
    decode: Callable[[bytes, str], tuple[object, int]]


LAYOUTS = {
    "control": Layout("csv", "", csv_files.CONTENT_TYPE, csv_files.decode_log),
    "status": Layout(
        "pkl", "", TABLE_COLUMNS["status_cells"]["cycles"], pickle_files.decode_cell
    ),
    "clock": Layout(
        "mat",
        "clock/",
        TABLE_COLUMNS["clock_cells"]["cycles"],
        mat_files.decode_clock_cell,
    ),
    "operation": Layout(
        "mat",
        "operation/",
        TABLE_COLUMNS["operation_cells"]["operations"],
        mat_files.decode_operation_cell,
    ),
}


def read_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Read a data folder's `inbox_files` table, falling back to all files in the folder.

    A file's `upload_id` is a hash of its path and modification time, so it is stable across runs.
    Only files with a known layout are opened.
    """
    tables = Tables(spark, folder)
    if tables.has("inbox_files"):
        return tables.read("inbox_files")
    if not folders.exists(spark, folder):
        raise FileNotFoundError(folder)
    return _as_uploads(_with_layout(files.list_files(spark, folder))).drop("layout")


def _as_uploads(listing_df: DataFrame) -> DataFrame:
    is_readable = col("layout").isNotNull() & (col("n_bytes") <= MAX_FILE_BYTES)
    return workspace.repartition_by_keys(listing_df, "location").select(
        xxhash64("file_path", "modified_at").alias("upload_id"),
        "file_path",
        "modified_at",
        files.content(when(is_readable, col("location"))).alias("file_bytes"),
        "n_bytes",
        "layout",
    )


def content_column(layout: str) -> str:
    """Return the name of the decoded content column for a layout."""
    return f"{layout}_content"


def classify(df: DataFrame) -> DataFrame:
    """Add `layout` (inferred from the path, null if unknown), `format` and `n_bytes` to uploads.

    Uploads from a folder listing already have `n_bytes` and are repartitioned. For other inputs,
    compute the file size and repartition if the input is small.
    """
    if "n_bytes" not in df.columns:
        file_size = octet_length("file_bytes").cast("bigint")
        df = workspace.repartition_if_small(df, "upload_id").withColumn(
            "n_bytes", file_size
        )
    return _with_layout(df)


def _with_layout(df: DataFrame) -> DataFrame:
    path = col("file_path")
    matches = {
        name: path.startswith(layout.path_prefix) & path.endswith(f".{layout.format}")
        for name, layout in LAYOUTS.items()
    }
    formats = [when(match, LAYOUTS[name].format) for name, match in matches.items()]
    return df.withColumns(
        {
            "layout": coalesce(*[when(match, name) for name, match in matches.items()]),
            "format": coalesce(*formats, lit(OTHER_FORMAT)),
        }
    )


def decode_files(listing_df: DataFrame, layout: str) -> DataFrame:
    """Decode the listed files using the given layout, regardless of their paths; see `decode`."""
    return _decode(_as_uploads(listing_df.withColumn("layout", lit(layout))), [layout])


def validate_uploads(df: DataFrame) -> DataFrame:
    """Validate each upload against its layout and discard the decoded content; see `decode`."""
    return _decode(classify(df), kept_layouts=())


def decode(df: DataFrame, layouts: Collection[str]) -> DataFrame:
    """Decode the uploads of the given layouts into one content column per layout.

    Returns one row per upload with its `status`. Accepted files have `n_records`. Rejected files
    have a `reason` and retain their `file_bytes` for quarantine; they never fail the job.
    """
    return _decode(classify(df).where(col("layout").isin(*layouts)), layouts)


def _decode(df: DataFrame, kept_layouts: Collection[str]) -> DataFrame:
    # Always convert content to its column type, so validation and decoding reject the same files.
    full_schema = to_arrow_schema(StructType.fromDDL(to_ddl(_added_columns(LAYOUTS))))
    added = _added_columns(kept_layouts)
    passthrough = dict(df.drop("file_bytes").dtypes)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = zip(batch["layout"], batch["stem"], batch["file_bytes"])
            rows = [
                _decode_file(*[item.as_py() for item in file], full_schema)
                for file in inputs
            ]
            decoded = pa.concat_batches([row.select(list(added)) for row in rows])
            columns = batch.select(list(passthrough)).columns + decoded.columns
            yield pa.RecordBatch.from_arrays(columns, [*passthrough, *added])

    input_df = df.withColumns(
        {
            "stem": paths.file_stem(col("file_path")),
            "file_bytes": when(col("layout").isNotNull(), col("file_bytes")),
        }
    )
    status = (
        when(col("layout").isNull(), "skipped")
        .when(col("reason").isNotNull(), "rejected")
        .otherwise("accepted")
    )
    return input_df.mapInArrow(decode_batches, to_ddl(passthrough | added)).withColumn(
        "status", status
    )


def _added_columns(layouts: Collection[str]) -> dict[str, str]:
    content_columns = {
        content_column(name): LAYOUTS[name].content_type for name in layouts
    }
    return {
        "n_records": "bigint",
        "reason": "string",
        "file_bytes": "binary",
        **content_columns,
    }


def _decode_file(
    layout: str | None, stem: str, data: bytes, schema: pa.Schema
) -> pa.RecordBatch:
    if layout is None:
        return pa.RecordBatch.from_pylist([{}], schema)
    try:
        if data is None:
            raise ValueError(
                "too large to decode whole; convert_raw_folder splits CSV logs"
            )
        content, n_records = LAYOUTS[layout].decode(data, stem)
        row = {"n_records": n_records, content_column(layout): content}
        return pa.RecordBatch.from_pylist([row], schema)
    except Exception as error:
        # Corrupt input can cause a decoder to raise any exception type.
        reason = f"{type(error).__name__}: {error}".encode(errors="replace")
        return pa.RecordBatch.from_pylist(
            [{"reason": reason, "file_bytes": data}], schema
        )
