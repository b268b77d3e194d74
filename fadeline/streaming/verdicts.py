"""Streaming quality checks for control logs with late, duplicate or out-of-order lines.

A late line can relabel subsequent rest stages and shift the drift check's baseline, so it can also
affect later cycles. To avoid rereading the whole file, aggregation runs in two stages:

1. Five fields of each line are appended to Parquet in blocks. Blocks affected by a batch are read
   back and reduced to one partial aggregate per cycle (see `datasets.control_pieces`).
2. The partial aggregates of the affected files are merged into cycles and quality-checked.

The stream itself is stateless, so its checkpoint does not grow with the number of lines.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fadeline import workspace
from fadeline.datasets import control, control_pieces
from fadeline.datasets.control_pieces import (
    FILE_BLOCK_KEY,
    FILE_CYCLE_KEY,
    PARTIAL_AGG_COLUMNS,
    PARTIAL_AGG_KEY,
)
from fadeline.operators import scans
from fadeline.sinks.stream_tables import BATCH_ID, AppendTable, UpsertTable
from fadeline.streaming.job import StreamJob

VERDICT_COLUMNS = {
    "file_id": "bigint",
    "cycle_number": "int",
    "n_lines": "bigint",
    "capacity": "double",
    "n_runs": "bigint",
    "max_gap": "double",
    "keep": "boolean",
}
BLOCK_COLUMNS = dict.fromkeys(FILE_BLOCK_KEY, "bigint")
LINE_COLUMNS = BLOCK_COLUMNS | {
    "sample_idx": "bigint",
    "cycle_number": "int",
    "time": "double",
    "activity": "int",
    "discharged_ah": "double",
}


@dataclass(frozen=True)
class ControlVerdicts(StreamJob):
    """Maintains the quality check result for each control cycle.

    Attributes:
        files: Static file listing, whose `file_path` selects each file's capacity rule.
        lines_per_block: Block size, i.e. the number of lines reprocessed for one late line. Must
            not change between restarts.
    """

    row_key = ("file_id", "line_no")

    files: DataFrame
    lines_per_block: int = 512

    @property
    def table(self) -> UpsertTable:
        return UpsertTable(
            self.spark, f"{self.output}/table", VERDICT_COLUMNS, FILE_CYCLE_KEY
        )

    @property
    def pieces(self) -> UpsertTable:
        """The partial aggregates of all blocks processed so far."""
        return UpsertTable(
            self.spark,
            f"{self.output}/pieces",
            PARTIAL_AGG_COLUMNS,
            list(PARTIAL_AGG_KEY),
        )

    @property
    def lines(self) -> AppendTable:
        """The metric input columns of all lines received so far, including duplicates."""
        return AppendTable(self.spark, f"{self.output}/lines", LINE_COLUMNS)

    @property
    def blocks(self) -> AppendTable:
        """The index of `lines`, recording which blocks appear in each batch."""
        return AppendTable(self.spark, f"{self.output}/blocks", BLOCK_COLUMNS)

    def needed(self, df: DataFrame) -> DataFrame:
        return df.drop("ecell_v", "current_ma")

    def changes(self, stream_df: DataFrame) -> DataFrame:
        keyed_df = scans.in_blocks(stream_df, "line_no", self.lines_per_block)
        return keyed_df.select(
            *FILE_BLOCK_KEY, *control_pieces.get_metric_input_columns()
        )

    def touched_lines(self, batch_id: int) -> DataFrame:
        """Read all lines in the blocks affected by a batch, skipping unrelated batches."""
        index_df = self.blocks.read_batches(self.blocks.batch_ids())
        affected_blocks_df = index_df.filter(col(BATCH_ID) == batch_id).select(
            FILE_BLOCK_KEY
        )
        batch_ids_df = (
            index_df.join(affected_blocks_df, FILE_BLOCK_KEY, "semi")
            .select(BATCH_ID)
            .distinct()
        )
        lines_df = self.lines.read_batches(
            [matched_id for (matched_id,) in batch_ids_df.collect()]
        )
        return lines_df.drop(BATCH_ID).join(affected_blocks_df, FILE_BLOCK_KEY, "semi")

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        self.lines.write_batch(batch_df, batch_id)
        self.blocks.write_batch(batch_df.select(FILE_BLOCK_KEY).distinct(), batch_id)
        self.pieces.write_batch(
            control_pieces.compute_partial_aggregates(self.touched_lines(batch_id)),
            batch_id,
        )
        affected_files_df = (
            self.pieces.written_in(batch_id).select("file_id").distinct()
        )
        merged_df = control_pieces.merge_partial_aggregates(
            self.pieces.read(among=affected_files_df)
        )
        cycles_df = workspace.materialize(merged_df.drop("started", "blocks"))

        checked_df = control.apply_cycle_gates(cycles_df, self.files)
        results_df = checked_df.withColumnRenamed("n_samples", "n_lines")
        existing_df = self.table.read(before=batch_id, among=affected_files_df)
        self.table.write_batch(
            results_df.select(*VERDICT_COLUMNS).subtract(existing_df), batch_id
        )
