"""Base class for streaming jobs, handling output paths, checkpointing and query startup."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fadeline import session
from fadeline.operators.deliveries import split_by_arrival
from fadeline.sinks.stream_tables import AppendTable, UpsertTable

# State store defaults. Explicit session settings take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob(ABC):
    """Maintains `<output>/table` from a stream, and resumes from `<output>/checkpoint`."""

    # The columns that identify an input row.
    row_key: ClassVar[Sequence[str]]
    settings: ClassVar[dict[str, str]] = STATE_SETTINGS

    spark: SparkSession
    output: str

    @property
    @abstractmethod
    def table(self) -> AppendTable | UpsertTable:
        """The job's output table."""

    @abstractmethod
    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming plan that emits the new or updated rows of each micro-batch."""

    def needed(self, df: DataFrame) -> DataFrame:
        """Select the input rows and columns the job needs; only these go to the landing table."""
        return df

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to the output table."""
        self.table.write_batch(batch_df, batch_id)

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Process available data and stop, or keep running at an `interval` such as '1 minute'."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        # AQE does not apply to stateful shuffles, and each partition opens its own state store.
        shuffle_conf = {
            session.PARTITIONS_SETTING: str(session.shuffle_partitions(self.spark))
        }
        with session.defaults(self.spark, self.settings | shuffle_conf):
            return (
                self.changes(stream_df)
                .writeStream.outputMode("update")
                .foreachBatch(self.commit)
                .option("checkpointLocation", f"{self.output}/checkpoint")
                .trigger(**trigger)
                .start()
            )

    def deliver(self, df: DataFrame) -> None:
        """Append rows to `<output>/landing` and run the stream until they are processed."""
        df = self.needed(df)
        landing_table = self._landing(df)
        landing_table.write_batch(df, max(landing_table.batch_ids(), default=-1) + 1)
        self.start(landing_table.read_stream()).awaitTermination()

    def backfill(
        self, history_df: DataFrame, arrival_column: str, deliveries: int
    ) -> DataFrame:
        """Replay historical rows in `arrival_column` order and return the output table.

        Each batch is processed by a separate run that resumes from the checkpoint. Rerunning after
        an interruption, or after rows are added anywhere in the history, appends only the rows
        whose `row_key` is not yet in the landing table.
        """
        history_df = self.needed(history_df)
        landing_table = self._landing(history_df)
        if landing_table.batch_ids():
            history_df = history_df.join(
                landing_table.read(), list(self.row_key), "anti"
            )
        for batch_df in split_by_arrival(history_df, arrival_column, deliveries):
            self.deliver(batch_df)
        return self.table.read()

    def _landing(self, df: DataFrame) -> AppendTable:
        return AppendTable(self.spark, f"{self.output}/landing", dict(df.dtypes))
