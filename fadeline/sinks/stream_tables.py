"""Parquet streaming sinks with exactly-once semantics.

Each micro-batch writes to its own `batch_id=<number>` partition. A batch retried after a failure
reads only earlier batches and overwrites its own partition, so retries are idempotent.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number

from fadeline import folders
from fadeline.schema import conform_to_schema, to_ddl

logger = logging.getLogger(__name__)

BATCH_ID = "batch_id"


@dataclass(frozen=True)
class AppendTable:
    """An append-only table partitioned by micro-batch, readable by any Parquet reader."""

    spark: SparkSession
    root: str
    columns: Mapping[str, str]

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch, overwriting any rows from an earlier attempt at the same batch."""
        (
            conform_to_schema(df, self.columns)
            .withColumn(BATCH_ID, lit(batch_id))
            .write.partitionBy(BATCH_ID)
            .option("partitionOverwriteMode", "dynamic")
            .parquet(self.root, mode="overwrite")
        )
        logger.info("wrote batch %d of %s", batch_id, self.root)

    def batch_ids(self) -> list[int]:
        """Return the IDs of the batches that wrote rows, in ascending order."""
        return folders.list_partition_numbers(self.spark, self.root, BATCH_ID)

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the `batch_id` column."""
        schema = {**self.columns, BATCH_ID: "bigint"}
        if not batch_ids:
            return conform_to_schema(self.spark.range(0).filter("false"), schema)
        reader = self.spark.read.schema(to_ddl(schema)).option("basePath", self.root)
        return reader.parquet(
            *[f"{self.root}/{BATCH_ID}={batch_id}" for batch_id in batch_ids]
        )

    def read(self) -> DataFrame:
        """Read all rows."""
        return self.read_batches(self.batch_ids()).drop(BATCH_ID)

    def read_stream(self) -> DataFrame:
        """Read existing and future batches as a streaming DataFrame."""
        reader = self.spark.readStream.schema(to_ddl(self.columns))
        return reader.parquet(self.root).select(*self.columns)


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one current row per `key`, where each batch writes only its changes.

    Reads select the latest version of each key. A full snapshot is written every `snapshot_every`
    batches, so a read scans at most that many partitions and older ones can be archived.
    """

    spark: SparkSession
    root: str
    columns: Mapping[str, str]
    key: Sequence[str]
    snapshot_every: int = 32

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Upsert rows by key. A row with `deleted` set to true is a tombstone that deletes its key."""
        changelog = self._log
        prior_ids = self._batches_before(batch_id)
        if (
            prior_ids
            and prior_ids[-1] // self.snapshot_every < batch_id // self.snapshot_every
        ):
            changes = conform_to_schema(df, changelog.columns).withColumn(
                BATCH_ID, lit(batch_id)
            )
            latest_df = self._newest(
                changelog.read_batches(prior_ids).unionByName(changes)
            )
            # Keep this batch's tombstones so its partition is written even if it deletes every row.
            df = latest_df.filter(
                ~col("deleted").eqNullSafe(True) | (col(BATCH_ID) == batch_id)
            )
        changelog.write_batch(df, batch_id)

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or the table state prior to batch `before`.

        `among` holds values for a subset of the key columns and is semi-joined before the merge.
        """
        versions = self._log.read_batches(self._batches_before(before))
        if among is not None:
            versions = versions.join(among, among.columns, "semi")
        current_df = self._newest(versions).filter(~col("deleted").eqNullSafe(True))
        return current_df.select(*self.columns)

    def written_in(self, batch_id: int) -> DataFrame:
        """Return the rows written by the given batch."""
        matching_ids = [
            stored_id for stored_id in self._log.batch_ids() if stored_id == batch_id
        ]
        return self._log.read_batches(matching_ids).select(*self.columns)

    @property
    def _log(self) -> AppendTable:
        return AppendTable(
            self.spark, self.root, {**self.columns, "deleted": "boolean"}
        )

    def _batches_before(self, before: int | None) -> list[int]:
        """Return the batch IDs below `before`, starting at the latest snapshot among them."""
        prior_ids = [
            batch_id
            for batch_id in self._log.batch_ids()
            if before is None or batch_id < before
        ]
        interval = self.snapshot_every
        return [
            batch_id
            for batch_id in prior_ids
            if batch_id // interval == prior_ids[-1] // interval
        ]

    def _newest(self, versions: DataFrame) -> DataFrame:
        version_rank = row_number().over(
            Window.partitionBy(*self.key).orderBy(desc(BATCH_ID))
        )
        return (
            versions.withColumn("age", version_rank).filter(col("age") == 1).drop("age")
        )
