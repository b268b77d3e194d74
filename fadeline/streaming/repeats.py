"""Deduplication of redelivered messages in the live feed."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, shiftright, timestamp_seconds
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fadeline.datasets.live import MESSAGE_KEY
from fadeline.functions.clocks import seconds_between
from fadeline.streaming.job import StreamJob

# Sets the number of messages tracked per state entry. Must not change between restarts.
BLOCK_BITS = 13
MESSAGES_PER_BLOCK = 1 << BLOCK_BITS


def deduplicate_messages(df: DataFrame, output_mode: str) -> DataFrame:
    """Deduplicate messages using a bitmap per channel and block, with one bit per message."""
    # Pass timestamps as strings because pandas supports only a few centuries of Spark's range.
    timestamp_columns = [name for name, dtype in df.dtypes if dtype == "timestamp_ntz"]
    keyed_df = df.withColumns(
        {name: col(name).cast("string") for name in timestamp_columns}
        | {"block": shiftright("seq_no", BLOCK_BITS)}
    )
    deduplicated_df = keyed_df.groupBy("channel_id", "block").applyInPandasWithState(
        _deduplicate_block,
        keyed_df.schema,
        "seen binary",
        output_mode,
        GroupStateTimeout.NoTimeout,
    )
    return deduplicated_df.select(*[col(name).cast(dtype) for name, dtype in df.dtypes])


def _deduplicate_block(
    block: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    bitmap = state.get[0] if state.exists else bytes(MESSAGES_PER_BLOCK // 8)
    seen = np.unpackbits(np.frombuffer(bitmap, np.uint8))
    for messages in batches:
        offsets = messages["seq_no"].to_numpy() % MESSAGES_PER_BLOCK
        unique_offsets, first_indices = np.unique(offsets, return_index=True)
        new_messages = messages.iloc[first_indices[seen[unique_offsets] == 0]]
        seen[unique_offsets] = 1
        if len(new_messages):
            state.update((np.packbits(seen).tobytes(),))
            yield new_messages


@dataclass(frozen=True)
class ExactlyOnceJob(StreamJob):
    """Base class for jobs that must process each message exactly once.

    Attributes:
        reordering: Watermark delay bounding how far out of order `received_at` may be, such as
            '1 hour'. Deduplication state expires after this delay. Late readings are kept because
            their `received_at` is recent; later duplicates are dropped because they carry the
            original `received_at`. If None, any order is safe, at one bit of state per message.
    """

    row_key = tuple(MESSAGE_KEY)

    reordering: str | None = None

    def first_deliveries(self, df: DataFrame, output_mode: str = "update") -> DataFrame:
        """Deduplicate the stream. `output_mode` must be 'append' if an aggregation follows."""
        if self.reordering is None:
            return deduplicate_messages(df, output_mode)
        epoch_seconds = seconds_between(
            expr("TIMESTAMP_NTZ '1970-01-01'"), col("received_at")
        )
        return (
            df.withColumn("receipt", timestamp_seconds(epoch_seconds))
            .withWatermark("receipt", self.reordering)
            .dropDuplicates([*MESSAGE_KEY, "receipt"])
            .drop("receipt")
        )
