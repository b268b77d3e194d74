"""Checkpointed conversion that skips completed cells when resumed after an interruption."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from fadeline import folders, workspace
from fadeline.conversion.publish import publish, get_cell_store
from fadeline.datasets import fleet
from fadeline.datasets.base import Dataset
from fadeline.operators.deliveries import split_by_arrival
from fadeline.operators.inventory import summarize_cells
from fadeline.schema import CELL_NAME_COLUMNS, CELL_NAMES, to_ddl, with_cell_id


@dataclass(frozen=True)
class ResumableConversion:
    """A conversion that checkpoints completed cells in `<output>/finished/run=<number>`.

    A cell is checkpointed only after its samples are committed. Partial output from an interrupted
    run is overwritten when the affected cells are converted again.
    """

    spark: SparkSession
    output: str

    def run(
        self,
        datasets: Sequence[Dataset],
        where: Column | None = None,
        cells_per_wave: int = 10_000,
    ) -> int:
        """Convert pending cells, optionally filtered by `where`, and return the number converted.

        Commits in batches of about `cells_per_wave` cells, so an interruption loses at most one
        batch.
        """
        pending_df = fleet.cells(datasets).join(
            self.finished(), list(CELL_NAMES), "anti"
        )
        pending_df = workspace.materialize(
            pending_df if where is None else pending_df.filter(where)
        )

        run_number = (
            max(
                folders.list_partition_numbers(self.spark, self._record, "run"),
                default=0,
            )
            + 1
        )
        checkpoint_path = f"{self._record}/run={run_number}"
        folders.create(self.spark, checkpoint_path)

        n_converted = 0
        n_batches = math.ceil(pending_df.count() / cells_per_wave)
        for batch_df in split_by_arrival(
            with_cell_id(pending_df), "cell_id", n_batches
        ):
            cells = batch_df.select(*CELL_NAMES)
            if n_cells := cells.count():
                publish(
                    self.spark,
                    [dataset.only(cells) for dataset in datasets],
                    self.output,
                )
                cells.write.parquet(checkpoint_path, mode="append")
                n_converted += n_cells
        return n_converted

    def finished(self) -> DataFrame:
        """Return completed cells, including those without samples, and their `finished_in` run."""
        folders.create(self.spark, self._record)
        reader = self.spark.read.schema(to_ddl({**CELL_NAME_COLUMNS, "run": "int"}))
        return reader.parquet(self._record).withColumnRenamed("run", "finished_in")

    def report(self) -> DataFrame:
        """Return completed cells with their stored sample and cycle counts."""
        summary_df = summarize_cells(
            get_cell_store(self.spark, self.output).read(), CELL_NAMES
        )
        return (
            self.finished()
            .join(summary_df, list(CELL_NAMES), "left")
            .select(*CELL_NAMES, "finished_in", "n_samples", "n_cycles")
            .fillna(0, ["n_samples", "n_cycles"])
        )

    @property
    def _record(self) -> str:
        return f"{self.output}/finished"
