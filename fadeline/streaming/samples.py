"""Streaming jobs for cell files and unified samples."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from fadeline import workspace
from fadeline.analytics.curves import capacity_fade, filter_discharge_samples
from fadeline.conversion.publish import UPLOAD_KEY, get_rejected_files
from fadeline.datasets import fleet
from fadeline.schema import CYCLE, SAMPLE_COLUMNS
from fadeline.sinks.stream_tables import AppendTable, UpsertTable
from fadeline.sources import uploads
from fadeline.sources.tables import TABLE_COLUMNS
from fadeline.streaming.job import StreamJob


@dataclass(frozen=True)
class InboxConversion(StreamJob):
    """Converts incoming uploads and writes rejected ones to `<output>/quarantine` with a reason."""

    row_key = tuple(UPLOAD_KEY)

    layouts: Collection[str] = ("control", "status")

    @property
    def table(self) -> AppendTable:
        return AppendTable(
            self.spark, f"{self.output}/table", UPLOAD_KEY | SAMPLE_COLUMNS
        )

    @property
    def quarantine(self) -> AppendTable:
        """The table of rejected uploads."""
        columns = TABLE_COLUMNS["inbox_files"] | {"reason": "string"}
        return AppendTable(self.spark, f"{self.output}/quarantine", columns)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        # Each upload contains a complete cell, so the batch conversion can be reused without state.
        with workspace.cached(uploads.decode(batch_df, self.layouts)) as decoded_df:
            self.quarantine.write_batch(get_rejected_files(decoded_df), batch_id)
            self.table.write_batch(
                fleet.convert(fleet.from_uploads(decoded_df)), batch_id
            )


class CapacityFade(StreamJob):
    """Updates each cycle's discharge capacity as unified samples arrive in any order."""

    row_key = ("cell_id", "sample_idx")

    @property
    def table(self) -> UpsertTable:
        columns = {
            "cell_id": "bigint",
            "cycle_number": "int",
            "n_discharge": "bigint",
            "last_idx": "bigint",
            "capacity": "double",
        }
        return UpsertTable(self.spark, f"{self.output}/table", columns, CYCLE)

    def needed(self, df: DataFrame) -> DataFrame:
        return filter_discharge_samples(df).select(
            *CYCLE, "sample_idx", "charge_stage", "capacity"
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        extra_aggregates = {"n_discharge": count("*"), "last_idx": F.max("sample_idx")}
        return capacity_fade(stream_df, extra=extra_aggregates)
