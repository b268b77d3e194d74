"""Per-channel sessionization of the live feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, count, count_if, lit

from fadeline import workspace
from fadeline.datasets.live import MESSAGE_KEY
from fadeline.functions.clocks import floor_to_minutes, seconds_between
from fadeline.operators.gates import INTERRUPTION_S
from fadeline.operators.windows import preceding_frame, running_frame
from fadeline.sinks.stream_tables import UpsertTable
from fadeline.streaming.repeats import ExactlyOnceJob

SESSION_COLUMNS = {
    "channel_id": "bigint",
    "started_at": "timestamp_ntz",
    "ended_at": "timestamp_ntz",
    "n_samples": "bigint",
}


def activity_spans(df: DataFrame) -> DataFrame:
    """Aggregate each channel's messages into spans, using buckets too short for a session gap."""
    time_bucket = floor_to_minutes(col("measured_at"), INTERRUPTION_S // 60)
    spans_df = df.groupBy("channel_id", time_bucket).agg(
        F.min("measured_at").alias("started_at"),
        F.max("measured_at").alias("ended_at"),
        count("*").alias("n_samples"),
    )
    return spans_df.select(*SESSION_COLUMNS)


def merge_sessions(sessions_df: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Merge new spans into existing sessions.

    Returns new and updated sessions, plus `deleted` tombstones for sessions merged into an earlier
    one. The window functions run over sessions and time buckets; a channel has at most one of each
    per ten minutes, regardless of its sampling rate.
    """
    time_window = Window.partitionBy("channel_id").orderBy("started_at", "known")
    gap_s = seconds_between(
        F.max("ended_at").over(preceding_frame(time_window)), col("started_at")
    )
    session_window = Window.partitionBy("channel_id", "session_no")
    is_session_start = col("opens")
    merged_start = F.min("started_at").over(session_window)
    return (
        sessions_df.withColumn("known", lit(True))
        .unionByName(spans_df.withColumn("known", lit(False)))
        .withColumn("opens", coalesce(gap_s >= INTERRUPTION_S, lit(True)))
        .withColumn(
            "session_no", count_if(is_session_start).over(running_frame(time_window))
        )
        .withColumns(
            {
                "ended_at": F.max("ended_at").over(session_window),
                "n_samples": F.sum("n_samples").over(session_window),
                "grown": ~bool_and("known").over(session_window),
                "deleted": col("known") & (col("started_at") > merged_start),
            }
        )
        .filter((is_session_start & col("grown")) | col("deleted"))
        .select(*SESSION_COLUMNS, "deleted")
    )


class ActivitySessions(ExactlyOnceJob):
    """Groups each channel's messages into sessions separated by inactivity gaps.

    Spark's built-in session windows emit a session only after the watermark closes it. Arbitrarily
    late messages must still be able to merge two sessions, so each batch is upserted instead.
    """

    # RocksDB would preallocate 4 MB of disk per partition per start, far more than bitmaps need.
    settings = ExactlyOnceJob.settings | {
        "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false"
    }

    @property
    def table(self) -> UpsertTable:
        key = ["channel_id", "started_at"]
        return UpsertTable(self.spark, f"{self.output}/table", SESSION_COLUMNS, key)

    def needed(self, df: DataFrame) -> DataFrame:
        return df.select(*MESSAGE_KEY, "measured_at", "received_at")

    def changes(self, stream_df: DataFrame) -> DataFrame:
        # Spark cannot prune columns passed through Python, and each one adds serialization cost.
        watermark_columns = [] if self.reordering is None else ["received_at"]
        valid_df = stream_df.filter("measured_at IS NOT NULL").select(
            *MESSAGE_KEY, "measured_at", *watermark_columns
        )
        return self.first_deliveries(valid_df)

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        spans_df = workspace.materialize(activity_spans(batch_df))
        sessions_df = self.table.read(
            before=batch_id, among=spans_df.select("channel_id").distinct()
        )
        self.table.write_batch(merge_sessions(sessions_df, spans_df), batch_id)
