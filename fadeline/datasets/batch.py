"""Dataset `batch`: multi-cell files, stored as one row of parallel arrays per cycle.

Some tests were interrupted and resumed in a later batch under a different index. Their cycles are
appended to the original cell before the known-bad cells are excluded, because the continuation
records are also on the exclusion list.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from operator import or_
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    struct,
    transform,
    when,
    zeroifnull,
)

from fadeline.datasets.base import Dataset
from fadeline.datasets.profile import Profile
from fadeline.functions.numbers import finite, all_not_null
from fadeline.operators import capacity, gates, nested, scans, stages, timebase
from fadeline.operators.windows import preceding_frame
from fadeline.schema import CELL_NAMES

VECTORS = ("t_min", "voltage_v", "current_a", "temperature_c", "qc_ah", "qd_ah")
RAW_CELL_KEY = ["batch", "cell_index"]


class Continuation(NamedTuple):
    """A mapping from an interrupted cell (target) to the record that resumes its test (donor)."""

    target_batch: str
    target_index: int
    donor_batch: str
    donor_index: int


# Zero-based cell indices to exclude from each batch: cells that never faded to 80% capacity,
# records that only continue another cell, and noisy channels.
EXCLUDED_CELLS = {
    "2017-05-12": (8, 10, 12, 13, 22),
    "2017-06-30": (7, 8, 9, 15, 16),
    "2018-04-12": (2, 23, 32, 37, 42, 43),
}

# The five tests from the first batch that were resumed in the second.
CONTINUATIONS = (
    Continuation("2017-05-12", 0, "2017-06-30", 7),
    Continuation("2017-05-12", 1, "2017-06-30", 8),
    Continuation("2017-05-12", 2, "2017-06-30", 9),
    Continuation("2017-05-12", 3, "2017-06-30", 15),
    Continuation("2017-05-12", 4, "2017-06-30", 16),
)

# In this dataset, only a gap of an hour or more counts as an interruption.
INTERRUPTION_S = 3600

PROFILE = Profile(
    columns={
        "time": "t_min",
        "started": "first_time",
        "voltage": "voltage_v",
        "current": "current_a",
        "temperature": "temperature_c",
        "charge_capacity": "qc_ah",
        "discharge_capacity": "qd_ah",
    },
    units={"time": "min", "started": "min"},
    stage_rule=stages.from_current_fill,
    time_rule=timebase.since_record_start,
    gates=(gates.charged_and_discharged(), gates.continuous(INTERRUPTION_S)),
    capacity_rule=capacity.from_stage_counter,
)


@dataclass(frozen=True)
class BatchCells(Dataset):
    """Cycle rows keyed by `batch`, `cell_index` and `cycle_pos`, possibly with duplicates.

    Attributes:
        blocks_per_stretch: Number of cycle blocks always written to the same output file. By
            default, only endurance tests of 16,384 cycles or more are split across files.
    """

    name = "batch"
    extra_columns = ("temperature", "charge_capacity", "discharge_capacity")
    labels = CELL_NAMES
    key = (scans.PART, *RAW_CELL_KEY, scans.BLOCK)
    profile = PROFILE

    content: DataFrame
    excluded: Mapping[str, Sequence[int]] = field(default_factory=EXCLUDED_CELLS.copy)
    continuations: Sequence[Continuation] = CONTINUATIONS
    selection: DataFrame | None = None
    blocks_per_stretch: int = 16

    def cells(self) -> DataFrame:
        labelled_df = (
            self.content.select(RAW_CELL_KEY).distinct().withColumns(self._names())
        )
        return self._selected(labelled_df).select(*self.labels)

    def only(self, cells: DataFrame) -> Self:
        return replace(self, selection=self._selected(cells))

    def samples(self) -> DataFrame:
        # Shuffle whole cycles once, by cell and block; conversion and store reuse the partitioning.
        records = self._selected(self._stitched().filter("covered AND usable"))
        blocks_df = scans.in_blocks(records, "cycle_number", scans.CYCLES_PER_BLOCK)
        combined_df = blocks_df.unionByName(
            _build_block_offset_rows(blocks_df), allowMissingColumns=True
        )
        block_window = preceding_frame(
            Window.partitionBy(*self.key).orderBy("cycle_number")
        )
        return (
            scans.repartition_in_order(
                combined_df, RAW_CELL_KEY, self._block_extent(), self.blocks_per_stretch
            )
            .dropDuplicates([*self.key, "cycle_number"])
            .withColumn("first_idx", zeroifnull(F.sum("longest").over(block_window)))
            .transform(nested.with_zipped_readings, VECTORS)
            .transform(
                nested.explode_samples,
                [*self.key, "dataset", "cell_name", "cycle_number"],
            )
        )

    def census(self) -> DataFrame:
        cycles = self._stitched().select(
            *RAW_CELL_KEY, "cycle_number", "covered", "usable", "longest"
        )
        return cycles.distinct().withColumnRenamed("longest", "n_raw")

    def faults(self) -> DataFrame:
        return (
            nested.with_vector_lengths(self.content, VECTORS)
            .filter(col("fault").isNotNull())
            .distinct()
            .withColumn("record", struct(*VECTORS))
            .withColumnRenamed("cycle_pos", "record_pos")
        )

    def counts(self) -> DataFrame:
        """Count cells and cycles per batch, before and after exclusions."""
        is_valid = ~self._is_excluded()
        cells = self.content.groupBy(RAW_CELL_KEY).agg(
            count_distinct("cycle_pos").alias("cycles")
        )
        return cells.groupBy("batch").agg(
            count("*").alias("n_cells"),
            count_if(is_valid).alias("n_valid_cells"),
            F.sum("cycles").alias("n_cycles"),
            F.sum(when(is_valid, col("cycles")).otherwise(0)).alias("n_valid_cycles"),
            F.max("cycles").alias("max_cycles"),
        )

    def seams(self) -> DataFrame:
        """Return one row per continuation whose target and donor are both present.

        `cycle_offset` counts all target cycles, including those later dropped by a quality check.
        `qd_before` and `qd_after` are the discharge capacities of the target's last cycle and the
        donor's first cycle.
        """
        targets = [
            (link.target_batch, link.target_index) for link in self.continuations
        ]
        donors = [(link.donor_batch, link.donor_index) for link in self.continuations]
        pair_matches = array(
            *[_build_cell_filter(pair) for pair in zip(targets, donors)], lit(False)
        )
        cycles = self.content.filter(_build_cell_filter(targets + donors)).select(
            *RAW_CELL_KEY,
            array_position(pair_matches, True).alias("seam"),
            when(_build_cell_filter(targets), col("cycle_pos")).alias("target_pos"),
            when(_build_cell_filter(donors), col("cycle_pos")).alias("donor_pos"),
            array_max(transform("qd_ah", finite)).alias("discharged"),
        )
        aggregates = (
            "max_by(batch, target_pos) AS target_batch",
            "max_by(cell_index, target_pos) AS target_index",
            "min_by(batch, donor_pos) AS donor_batch",
            "min_by(cell_index, donor_pos) AS donor_index",
            "max(target_pos) + 1 AS cycle_offset",
            "count(DISTINCT donor_pos) AS donor_cycles",
            "max_by(discharged, target_pos) AS qd_before",
            "min_by(discharged, donor_pos) AS qd_after",
        )
        return (
            cycles.groupBy("seam")
            .agg(*map(expr, aggregates))
            .filter(all_not_null("target_index", "donor_index"))
            .drop("seam")
        )

    def _stitched(self) -> DataFrame:
        """Return all cycles, with continuations remapped to their target cell and renumbered."""
        is_donor = expr("batch = donor_batch AND cell_index = donor_index")
        remapped_columns = {
            "batch": coalesce("target_batch", "batch"),
            "cell_index": coalesce("target_index", "cell_index"),
            "cycle_number": expr("int(cycle_pos + 1 + coalesce(cycle_offset, 0))"),
        }
        # Safe to broadcast: `seams` has at most one row per configured continuation.
        return (
            nested.with_vector_lengths(self.content, VECTORS)
            .join(broadcast(self.seams()), is_donor, "left")
            .withColumns(remapped_columns)
            .withColumns(
                {
                    **self._names(),
                    "covered": ~self._is_excluded(),
                    "usable": isnull("fault"),
                }
            )
        )

    def _block_extent(self) -> list[int]:
        """Return bounds on all block indices. A continuation at most doubles a cycle number."""
        cycle_bounds = self.content.selectExpr(
            "min(cycle_pos) + 1", "max(cycle_pos) + 1"
        ).first()
        blocks = [
            factor * (bound or 0) // scans.CYCLES_PER_BLOCK
            for bound in cycle_bounds
            for factor in (1, 2)
        ]
        return [min(blocks), max(blocks)]

    def _is_excluded(self) -> Column:
        return _build_cell_filter(
            (batch, index)
            for batch, indices in self.excluded.items()
            for index in indices
        )

    def _names(self) -> dict[str, Column]:
        return {
            "dataset": lit(self.name),
            "cell_name": expr("'#' || string(cell_index + 1)"),
        }

    def _selected(self, df: DataFrame) -> DataFrame:
        if self.selection is None:
            return df
        return df.join(self.selection, list(self.labels), "semi")


def _build_block_offset_rows(cycles: DataFrame) -> DataFrame:
    """Build one offset row per block with the total sample count of the cell's earlier blocks.

    The row has no cycle number and sorts first, so a running sum within the block yields sample
    indices relative to the whole cell.
    """
    block_key = [*RAW_CELL_KEY, scans.BLOCK]
    preceding_window = preceding_frame(
        Window.partitionBy(RAW_CELL_KEY).orderBy(scans.BLOCK)
    )
    return (
        cycles.select(*block_key, "cycle_number", "longest")
        .repartition(*block_key)
        .dropDuplicates([*block_key, "cycle_number"])
        .groupBy(block_key)
        .agg(F.sum("longest").alias("longest"))
        .withColumn("longest", F.sum("longest").over(preceding_window))
    )


def _build_cell_filter(cells: Iterable[tuple[str, int]]) -> Column:
    """Build a filter on the given (batch, index) pairs that supports Parquet predicate pushdown."""
    indices_by_batch: dict[str, list[int]] = {}
    for batch, index in cells:
        indices_by_batch.setdefault(batch, []).append(index)
    predicates = [
        (col("batch") == batch)
        & expr(f"cell_index IN ({', '.join(map(str, indices))})")
        for batch, indices in indices_by_batch.items()
    ]
    return reduce(or_, predicates) if predicates else lit(False)
