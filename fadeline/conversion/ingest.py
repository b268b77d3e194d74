"""Ingest directories of raw laboratory files into the input tables for conversion."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from fadeline import files, workspace
from fadeline.datasets.fleet import get_content_table_name
from fadeline.datasets.selection import Selection
from fadeline.operators.sets import union_all
from fadeline.schema import conform_to_schema
from fadeline.sinks.reports import quarantine
from fadeline.sources import batch_files, csv_folder, uploads
from fadeline.sources.listing import with_cell_names, select_latest_files
from fadeline.sources.tables import TABLE_COLUMNS, Tables

_UNSELECTED_FILE_REASON = (
    "its place or extension is not that of a cell file, or its cell has a newer file"
)


def ingest_folders(
    spark: SparkSession,
    roots: Mapping[str, str],
    output: str,
    selection: Selection | None = None,
) -> Tables:
    """Decode each dataset's directory into a new data directory under `<output>/tables`.

    Every file is either decoded or quarantined with a reason. Quarantined files are excluded from
    all tables, so a conversion does not overwrite the existing output for their cells.
    If `selection` is given, only the files it may require are processed.
    """
    tables = Tables(spark, f"{output}/tables/run={workspace.generate_unique_name()}")
    listed_files = with_cell_names(_with_file_id(files.list_files(spark, roots)))
    if selection is not None:
        # Keep all batch files: any of them may continue a cell from another file.
        listed_files = listed_files.filter(
            selection.matches() | (col("dataset") == "batch")
        )
    latest_files = listed_files.join(
        select_latest_files(listed_files), "file_id", "semi"
    )
    latest_files = workspace.materialize_table(latest_files)

    skipped_ids = listed_files.join(latest_files, "file_id", "anti").select("file_id")
    failures = [skipped_ids.withColumn("reason", lit(_UNSELECTED_FILE_REASON))]
    for dataset in roots:
        table_name = get_content_table_name(dataset)
        content, failed_files = _decode(
            latest_files.filter(col("dataset") == dataset), dataset
        )
        conform_to_schema(content, TABLE_COLUMNS[table_name]).write.parquet(
            tables.path(table_name)
        )
        failures.append(failed_files.select("file_id", "reason"))

    source_files = conform_to_schema(listed_files, TABLE_COLUMNS["source_files"])
    rejected_df = quarantine(
        source_files.join(union_all(failures), "file_id"), output, "raw_files"
    )
    source_files.join(rejected_df, "file_id", "anti").write.parquet(
        tables.path("source_files")
    )
    return tables


def _decode(source_files: DataFrame, dataset: str) -> tuple[DataFrame, DataFrame]:
    """Return the decoded content and one `reason` per unreadable file, both keyed by `file_id`."""
    if dataset == "control":
        log_lines, failed_files = csv_folder.read_logs(source_files)
        return _with_file_id(log_lines), _with_file_id(failed_files)
    if dataset == "batch":
        cycles = workspace.materialize_table(
            batch_files.split_batch_files(source_files)
        )
        errors_by_file = cycles.filter("reason IS NOT NULL").groupBy("file_id")
        failed_files = workspace.materialize_table(
            errors_by_file.agg(F.min("reason").alias("reason"))
        )
        return cycles.join(failed_files, "file_id", "anti"), failed_files
    _, nested_column = TABLE_COLUMNS[get_content_table_name(dataset)]
    decoded_df = _with_file_id(uploads.decode_files(source_files, dataset)).drop(
        "file_bytes"
    )
    cells = workspace.materialize_table(
        decoded_df.withColumnRenamed(uploads.content_column(dataset), nested_column)
    )
    return cells.filter("reason IS NULL"), cells.filter("reason IS NOT NULL")


def _with_file_id(df: DataFrame) -> DataFrame:
    return df.withColumn("file_id", xxhash64("file_path"))
