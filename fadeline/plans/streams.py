"""Jobs that replay a stored table through a streaming job and return its output table.

The input is split into `deliveries` chunks, and the stream is stopped and resumed between them.
Rerunning a job with the same `output` adds any new rows or files, regardless of their order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from fadeline.analytics.features import value_in_stages
from fadeline.schema import DISCHARGE
from fadeline.sources.tables import Tables
from fadeline.sources.uploads import read_uploads
from fadeline.streaming import capacity, feed, samples, sessions, verdicts
from fadeline.streaming.job import StreamJob
from fadeline.workspace import resolve_output_dir

DELIVERIES = 3


def stream_convert_inbox(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Convert CSV and pickle files exactly once as they arrive, and list the retained cycles.

    The unified samples are appended to `<output>/table`; every version of a file is retained.
    """
    job = samples.InboxConversion(spark, resolve_output_dir(spark, output))
    converted_samples = job.backfill(
        read_uploads(spark, data_dir), "upload_id", deliveries
    )
    return converted_samples.groupBy("upload_id", "cycle_number").agg(
        count("*").alias("n_samples"),
        F.max(value_in_stages("capacity", DISCHARGE)).alias("capacity"),
    )


def stream_control_verdicts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Validate control cycles incrementally, handling late, duplicate and out-of-order lines.

    The final table matches `control_cycle_verdicts`. Each micro-batch writes the validation results
    that changed.
    """
    tables = Tables(spark, data_dir)
    job = verdicts.ControlVerdicts(
        spark, resolve_output_dir(spark, output), tables.read("source_files")
    )
    return job.backfill(tables.read("control_log"), "line_no", deliveries)


def stream_capacity_fade(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Update the capacity fade table incrementally as unified samples arrive.

    The final table matches the `capacity_fade` job, even when a cycle spans micro-batches.
    """
    job = samples.CapacityFade(spark, resolve_output_dir(spark, output))
    return job.backfill(Tables(spark, data_dir).samples(), "sample_idx", deliveries)


def stream_land_samples(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Ingest live messages exactly once, converting to unified units and flagging late arrivals.

    A message is late if its delay exceeds ten minutes. Messages with no event time are quarantined.
    """
    return _backfill_from_feed(
        feed.SampleIngestion, spark, data_dir, output, deliveries
    )


def stream_cycle_capacity(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Integrate current to compute the capacities of running tests, correcting for late messages.

    Returns each channel's cycles with the Ah charged and discharged so far.
    """
    return _backfill_from_feed(
        capacity.CycleCapacity, spark, data_dir, output, deliveries
    )


def stream_test_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Sessionize each channel's messages to detect test interruptions in real time.

    An inactivity gap of 600 s or more ends a session. A late message that bridges the gap merges
    the two sessions.
    """
    return _backfill_from_feed(
        sessions.ActivitySessions, spark, data_dir, output, deliveries
    )


def stream_hourly_signals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Aggregate every running test into hourly windows, with one hour of allowed lateness.

    Each window reports its voltage range, peak current and mean temperature. Open windows are
    included.
    """
    return _backfill_from_feed(feed.HourlySignals, spark, data_dir, output, deliveries)


def stream_channel_state(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Maintain one row per running test with its latest state.

    Each row has the latest message's time, mode and cycle, and the last non-null voltage and
    temperature. Late or duplicate messages never overwrite newer state.
    """
    return _backfill_from_feed(feed.ChannelState, spark, data_dir, output, deliveries)


def _backfill_from_feed(
    kind: type[StreamJob],
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    deliveries: int,
) -> DataFrame:
    job = kind(spark, resolve_output_dir(spark, output))
    return job.backfill(
        Tables(spark, data_dir).read("live_feed"), "received_at", deliveries
    )
