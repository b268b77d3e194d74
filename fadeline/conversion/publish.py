"""Convert raw datasets or uploaded files and publish them cell by cell."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fadeline import workspace
from fadeline.datasets import fleet
from fadeline.datasets.base import Dataset
from fadeline.operators.sets import union_all
from fadeline.schema import CELL_NAME_COLUMNS
from fadeline.sinks.cell_store import CellStore
from fadeline.sinks.reports import quarantine, write_table
from fadeline.sources import uploads as upload_files

UPLOAD_KEY = {"upload_id": "bigint"}


def get_cell_store(
    spark: SparkSession, output: str, key: Mapping[str, str] = CELL_NAME_COLUMNS
) -> CellStore:
    """Return the cell store for an output directory."""
    return CellStore(spark, f"{output}/samples", key)


def publish(
    spark: SparkSession,
    datasets: Sequence[Dataset],
    output: str,
    key: Mapping[str, str] = CELL_NAME_COLUMNS,
) -> CellStore:
    """Convert the datasets in one job, overwrite their cells and quarantine invalid records."""
    if (invalid_records := fleet.find_faulty_records(datasets)) is not None:
        quarantine(invalid_records, output, "records")
    store = get_cell_store(spark, output, key)
    samples = union_all(
        (
            dataset.convert()
            if dataset.keeps_cells_together
            else store.gather(dataset.convert())
        )
        for dataset in datasets
    )
    store.write_gathered(samples, fleet.cells(datasets))
    return store


def accept_uploads(
    uploads: DataFrame, layouts: Collection[str], output: str
) -> DataFrame:
    """Decode each upload once, quarantine the rejected ones and return the accepted ones."""
    decoded_df = workspace.materialize_table(upload_files.decode(uploads, layouts))
    quarantine(get_rejected_files(decoded_df), output, "files")
    return decoded_df.filter(col("status") == "accepted")


def get_rejected_files(decoded_df: DataFrame) -> DataFrame:
    """Return the rejected uploads with their original content and rejection reason."""
    rejected_df = decoded_df.filter(col("status") == "rejected")
    return rejected_df.select(
        "upload_id", "file_path", "modified_at", "file_bytes", "reason"
    )


def publish_uploads(
    uploads: DataFrame, layouts: Collection[str], output: str
) -> CellStore:
    """Convert every readable upload of the given layouts into a store keyed by `upload_id`.

    The table `<output>/uploads` maps each ID to its source file.
    """
    accepted_df = accept_uploads(uploads, layouts, output)
    write_table(
        accepted_df.select("upload_id", "file_path", "modified_at"), f"{output}/uploads"
    )
    return publish(
        uploads.sparkSession, fleet.from_uploads(accepted_df), output, UPLOAD_KEY
    )
