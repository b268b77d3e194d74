"""Maintain a store with the latest readable version of each uploaded cell file."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from fadeline import folders, workspace
from fadeline.conversion.publish import accept_uploads, publish, get_cell_store
from fadeline.datasets import fleet
from fadeline.operators.inventory import summarize_cells
from fadeline.schema import to_ddl
from fadeline.sinks.cell_store import CellStore
from fadeline.sources.uploads import LAYOUTS

PATH_KEY = {"file_path": "string"}
VERSION_COLUMNS = {
    "file_path": "string",
    "modified_at": "timestamp_ntz",
    "upload_id": "bigint",
}


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest `upload_id` and `n_versions` per path, breaking ties by highest ID."""
    return versions.groupBy("file_path").agg(
        F.max(struct("modified_at", "upload_id"))
        .getField("upload_id")
        .alias("upload_id"),
        count("*").alias("n_versions"),
    )


def publish_first_and_last_versions(uploads: DataFrame, output: str) -> list[CellStore]:
    """Publish the first and last readable versions of each path to separate stores."""
    accepted_df = accept_uploads(uploads, list(LAYOUTS), output)
    stores = []
    for name, agg_func in (("first", F.min), ("last", F.max)):
        upload_id = agg_func(struct("modified_at", "upload_id"))["upload_id"].alias(
            "upload_id"
        )
        versions = workspace.materialize_table(
            accepted_df.groupBy("file_path").agg(upload_id)
        )
        datasets = fleet.from_uploads(
            accepted_df.join(versions, "upload_id", "semi"), [*PATH_KEY]
        )
        stores.append(
            publish(uploads.sparkSession, datasets, f"{output}/{name}", PATH_KEY)
        )
    return stores


@dataclass(frozen=True)
class ReexportStore:
    """A store keyed by `file_path`, with a log of accepted uploads in `<output>/versions`.

    The log is appended to only after the store is written, so an interrupted batch of uploads is
    safe to retry.
    """

    spark: SparkSession
    output: str
    layouts: Collection[str] = ("control", "status")

    def apply(self, uploads: DataFrame) -> None:
        """Upsert uploads into the store, skipping rejected, stale and already processed ones."""
        accepted_df = accept_uploads(uploads, self.layouts, self.output)
        existing_versions = self.versions()
        new_versions = accepted_df.select(*VERSION_COLUMNS).join(
            existing_versions, "upload_id", "anti"
        )
        latest_ids = get_latest_versions(
            existing_versions.unionByName(new_versions)
        ).select("upload_id")
        upsert_ids = workspace.materialize(
            latest_ids.join(new_versions, "upload_id", "semi")
        )

        if not upsert_ids.isEmpty():
            datasets = fleet.from_uploads(
                accepted_df.join(upsert_ids, "upload_id", "semi"), [*PATH_KEY]
            )
            publish(self.spark, datasets, self.output, PATH_KEY)
        new_versions.write.parquet(self._log, mode="append")

    def versions(self) -> DataFrame:
        """Read the version log of all accepted uploads."""
        folders.create(self.spark, self._log)
        return self.spark.read.schema(to_ddl(VERSION_COLUMNS)).parquet(self._log)

    def report(self) -> DataFrame:
        """Return each cell's stored version, version count and sample summary."""
        summary_df = summarize_cells(
            get_cell_store(self.spark, self.output, PATH_KEY).read(), [*PATH_KEY]
        )
        return (
            get_latest_versions(self.versions())
            .join(summary_df.drop("first_cycle"), "file_path", "left")
            .fillna(0, ["n_samples", "n_cycles"])
        )

    @property
    def _log(self) -> str:
        return f"{self.output}/versions"
