"""Streaming jobs for the live test feed, which may contain late or duplicate messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, max_by, when

from fadeline import workspace
from fadeline.datasets import live
from fadeline.functions.clocks import floor_to_minutes, seconds_between
from fadeline.sinks.stream_tables import AppendTable, UpsertTable
from fadeline.sources.tables import TABLE_COLUMNS
from fadeline.streaming.job import StreamJob
from fadeline.streaming.repeats import ExactlyOnceJob

# Thresholds in seconds on the delay from measurement to receipt. Messages are flagged as late
# above the first and excluded from the hourly aggregates above the second.
LATE_AFTER_S = 600
HOURLY_ALLOWED_LATENESS_S = 3600


def delay_s() -> Column:
    """Return the delay in seconds between a message's measurement and its first receipt."""
    return seconds_between(col("measured_at"), col("received_at"))


class SampleIngestion(ExactlyOnceJob):
    """Ingests deduplicated messages in unified units and quarantines those with no event time."""

    @property
    def table(self) -> AppendTable:
        columns = {
            "channel_id": "bigint",
            "seq_no": "bigint",
            "measured_at": "timestamp_ntz",
            "cycle_number": "int",
            "voltage": "double",
            "current": "double",
            "temperature": "double",
            "late": "boolean",
        }
        return AppendTable(self.spark, f"{self.output}/table", columns)

    @property
    def quarantine(self) -> AppendTable:
        """The table of raw messages with a null `measured_at`."""
        return AppendTable(
            self.spark, f"{self.output}/quarantine", TABLE_COLUMNS["live_feed"]
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return self.first_deliveries(stream_df)

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        has_event_time = col("measured_at").isNotNull()
        with workspace.cached(batch_df):
            valid_df = live.PROFILE.project(batch_df.filter(has_event_time))
            self.table.write_batch(
                valid_df.withColumn("late", delay_s() > LATE_AFTER_S), batch_id
            )
            self.quarantine.write_batch(batch_df.filter(~has_event_time), batch_id)


class HourlySignals(ExactlyOnceJob):
    """Aggregates each channel's signals by clock hour.

    Late messages are filtered by their own delay. With an event-time watermark, the result would
    depend on other channels' clocks and on micro-batch boundaries.
    """

    # Spark rejects aggregation after a custom stateful operator, as a watermark could drop its output.
    # Disabling the check is safe because the custom operator is only used without a watermark.
    settings = StreamJob.settings | {
        "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"
    }

    @property
    def table(self) -> UpsertTable:
        key = {"channel_id": "bigint", "hour_start": "timestamp_ntz"}
        signals = ("min_voltage", "max_voltage", "max_abs_current", "mean_temperature")
        columns = key | {"n_samples": "bigint"} | dict.fromkeys(signals, "double")
        return UpsertTable(self.spark, f"{self.output}/table", columns, list(key))

    def changes(self, stream_df: DataFrame) -> DataFrame:
        on_time_df = self.first_deliveries(
            stream_df.filter(delay_s() <= HOURLY_ALLOWED_LATENESS_S), "append"
        )
        return (
            live.PROFILE.project(on_time_df)
            .groupBy(
                "channel_id",
                floor_to_minutes(col("measured_at"), 60).alias("hour_start"),
            )
            .agg(
                count("*").alias("n_samples"),
                F.min("voltage").alias("min_voltage"),
                F.max("voltage").alias("max_voltage"),
                F.max(F.abs("current")).alias("max_abs_current"),
                avg("temperature").alias("mean_temperature"),
            )
        )


class ChannelState(StreamJob):
    """Maintains the latest status of each channel.

    Values are selected by highest `seq_no`, so late or duplicate messages cannot overwrite newer
    data and only one state row per channel is needed.
    """

    row_key = tuple(live.MESSAGE_KEY)

    @property
    def table(self) -> UpsertTable:
        columns = {
            "channel_id": "bigint",
            "seq_no": "bigint",
            "measured_at": "timestamp_ntz",
            "step_mode": "string",
            "cycle_number": "int",
            "voltage": "double",
            "temperature": "double",
        }
        return UpsertTable(self.spark, f"{self.output}/table", columns, ["channel_id"])

    def changes(self, stream_df: DataFrame) -> DataFrame:
        def get_latest_non_null(name: str) -> Column:
            return max_by(name, when(col(name).isNotNull(), col("seq_no"))).alias(name)

        latest_message_columns = ("measured_at", "step_mode", "cycle_number")
        return (
            live.PROFILE.project(stream_df)
            .groupBy("channel_id")
            .agg(
                F.max("seq_no").alias("seq_no"),
                *[
                    max_by(name, "seq_no").alias(name)
                    for name in latest_message_columns
                ],
                get_latest_non_null("voltage"),
                get_latest_non_null("temperature"),
            )
        )
