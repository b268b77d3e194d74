"""Write converted samples to the two archive tables used by the analysis jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, min_by

from fadeline import workspace
from fadeline.analytics.degradation import smooth_capacity
from fadeline.operators.lookups import look_up
from fadeline.operators.scans import SAMPLES_PER_BLOCK
from fadeline.schema import (
    CELL_NAME_COLUMNS,
    CELL_NAMES,
    conform_to_schema,
    to_ddl,
    with_cell_id,
)
from fadeline.sources.tables import ARCHIVE_SIGNALS, TABLE_COLUMNS, Tables


def write_archive(
    samples: DataFrame, archive_dir: str, holdout_fraction: float = 0.3
) -> Tables:
    """Append new cells to `archive_samples` and `archive_cells` in `archive_dir`.

    `samples` must include the cell name columns. Raw files contain no rated capacity or test
    conditions, so the catalogue uses the first cycle's smoothed capacity as `nominal_ah` and leaves
    the conditions null for manual backfill. Holdout assignment depends only on the name columns,
    so it is stable as the archive grows. Existing samples and catalogue entries are not modified.
    """
    archive = Tables(samples.sparkSession, archive_dir)
    renamed_df = with_cell_id(samples).withColumnsRenamed(ARCHIVE_SIGNALS)
    # The name columns compress well in Parquet and avoid a second conversion for the catalogue.
    schema = TABLE_COLUMNS["archive_samples"] | CELL_NAME_COLUMNS
    _append_new_cells(
        conform_to_schema(renamed_df, schema), archive, "archive_samples", "sample_idx"
    )

    archived_df = archive.spark.read.schema(to_ddl(schema)).parquet(
        archive.path("archive_samples")
    )
    first_capacity = min_by("smoothed", "cycle_number").alias("nominal_ah")
    nominal_capacities = (
        smooth_capacity(archive.samples()).groupBy("cell_id").agg(first_capacity)
    )
    # Cell IDs are uniformly distributed 64-bit hashes; scale them to [0, 1].
    normalized_hash = col("cell_id") / 2.0**64 + 0.5
    catalogue = (
        archived_df.select("cell_id", *CELL_NAMES)
        .distinct()
        .join(nominal_capacities, "cell_id", "left")
        .withColumn("holdout", normalized_hash < holdout_fraction)
    )
    entries = conform_to_schema(catalogue, TABLE_COLUMNS["archive_cells"])
    _append_new_cells(entries, archive, "archive_cells", "cell_id")
    return archive


def _append_new_cells(
    df: DataFrame, archive: Tables, table: str, position_column: str
) -> None:
    if archive.has(table):
        existing_ids = workspace.materialize_table(
            archive.read(table).select("cell_id").distinct()
        )
        df = look_up(
            df, existing_ids, "anti", "cell_id", position_column, SAMPLES_PER_BLOCK
        )
    df.write.parquet(archive.path(table), mode="append")
