"""Dataset `control`: flat logs whose stages are derived from the cycler's set points.

A cycle is kept if it has four stage runs, no interruption and a valid discharge capacity.
The capacity rule depends on the cell type, which is identified by the file's folder name.

Conversion scans the lines twice. The first pass computes cycle metrics from five narrow columns and
applies the quality gates. The second shuffles each line directly to its output partition, where it
is matched with its cycle's validation result.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    equal_null,
    expr,
    first,
    inline,
    lag,
    last,
    lit,
    shiftright,
    struct,
    when,
)

from fadeline import workspace
from fadeline.datasets import control_pieces
from fadeline.datasets.base import FilePerCellDataset
from fadeline.datasets.control_pieces import FILE_BLOCK_KEY, FILE_CYCLE_KEY
from fadeline.datasets.profile import Profile
from fadeline.functions.numbers import all_not_null
from fadeline.functions.paths import first_matching_label
from fadeline.operators import capacity, gates, scans, stages, timebase
from fadeline.operators.drift import trace_drift
from fadeline.operators.lookups import look_up
from fadeline.operators.windows import running_frame
from fadeline.schema import COMMON_COLUMNS, DISCHARGE

FILE_KEY = ("file_id",)

# Maps each folder name to the capacity rule for its cell type; the first match applies.
CAPACITY_RULES = {
    "Dataset_1_NCA_battery": "range",
    "Dataset_2_NCM_battery": "floor",
    "Dataset_3_NCM_NCA_battery": "drift",
}
DEFAULT_RULE = "any"
_DRIFT_RULE_FILTER = "rule = 'drift' AND capacity IS NOT NULL"

# Inclusive bounds in Ah. The `range` rule uses both; `floor` uses only the lower bound.
LOWEST_CAPACITY_AH = 2.5
HIGHEST_CAPACITY_AH = 3.5

_CAPACITY_GATE = gates.QualityGate("capacity", "capacity_ok")

# The profile omits the capacity gate, which depends on the input files: see `apply_cycle_gates`.
PROFILE = Profile(
    columns={
        "sample_idx": "line_no",
        "time": "time_s",
        "cycler_time": "time_s",
        "voltage": "ecell_v",
        "current": "current_ma",
    },
    units={"current": "mA"},
    stage_rule=stages.from_set_points,
    has_repeats=True,
    time_rule=partial(timebase.since_cycle_start, skip_missing=True),
    gates=(gates.stage_runs(), gates.continuous()),
    gap_clock="cycler_time",
    capacity_rule=capacity.from_counter_sum,
)


def label_lines(lines: DataFrame) -> DataFrame:
    """Return the stage of each deduplicated line, including lines without a cycle number."""
    # Duplicates are adjacent in the sort order that stage labelling has already established.
    block_window = Window.partitionBy(*FILE_KEY, scans.BLOCK).orderBy("sample_idx")
    return (
        stages.from_set_points(PROFILE.project(lines), FILE_KEY)
        .withColumn(
            "repeated", equal_null("sample_idx", lag("sample_idx").over(block_window))
        )
        .filter("NOT repeated")
        .selectExpr("file_id", "sample_idx AS line_no", "charge_stage")
    )


def compute_cycle_capacities(lines: DataFrame) -> DataFrame:
    """Compute each cycle's `capacity`: the maximum counter reading during discharge, or null.

    Discharge is detected row by row, so this needs no sort and is partially aggregated before the
    shuffle.
    """
    discharged_ah = when(
        stages.set_point_activity() == DISCHARGE, capacity.counter_sum()
    )
    cycle_lines = lines.filter(all_not_null(*FILE_CYCLE_KEY))
    return cycle_lines.groupBy(FILE_CYCLE_KEY).agg(
        F.max(discharged_ah).alias("capacity")
    )


def with_capacity_rule(cycles: DataFrame, files: DataFrame) -> DataFrame:
    """Join cycles to their file metadata and add the capacity `rule` matching the file path."""
    rule = coalesce(
        first_matching_label(col("file_path"), CAPACITY_RULES), lit(DEFAULT_RULE)
    )
    return look_up(cycles, files, "left", "file_id").withColumn("rule", rule)


def trace_drift_gate(
    capacities: DataFrame,
    files: DataFrame,
    cycle_range: Sequence[int | None] | None = None,
) -> DataFrame:
    """Return the drift gate's state and result for each `drift` rule cycle with a capacity."""
    drift_cycles = with_capacity_rule(capacities, files).filter(_DRIFT_RULE_FILTER)
    return trace_drift(
        drift_cycles, "file_id", all_cycles=capacities, number_range=cycle_range
    )


def validate_capacities(
    capacities: DataFrame,
    files: DataFrame,
    cycle_range: Sequence[int | None] | None = None,
) -> DataFrame:
    """Validate each cycle's `capacity` against the rule for its file.

    Adds `rule`, `capacity_ok` and the columns of `files`; unmatched files use the default rule.
    Passing `cycle_range`, the minimum and maximum cycle number, avoids a scan.
    """
    value, rule = col("capacity"), col("rule")
    within_limits = value.isNotNull() & (
        when(rule == "range", value.between(LOWEST_CAPACITY_AH, HIGHEST_CAPACITY_AH))
        .when(rule == "floor", value >= LOWEST_CAPACITY_AH)
        .otherwise(True)
    )
    non_drift_cycles = with_capacity_rule(capacities, files).filter(
        f"NOT ({_DRIFT_RULE_FILTER})"
    )
    limit_results = non_drift_cycles.withColumn("capacity_ok", within_limits)
    drift_trace = trace_drift_gate(capacities, files, cycle_range)
    drift_results = drift_trace.withColumnRenamed("accepted", "capacity_ok")
    return limit_results.unionByName(drift_results.drop("anchor", "k"))


def apply_cycle_gates(
    cycles: DataFrame, files: DataFrame, cycle_range: Sequence[int | None] | None = None
) -> DataFrame:
    """Apply all gates to the materialized output of `control_pieces.merge_partial_aggregates`."""
    capacity_results = validate_capacities(cycles, files, cycle_range)
    return gates.judge(capacity_results, (_CAPACITY_GATE, *PROFILE.gates))


def compute_cycle_metrics(
    lines: DataFrame, block_size: int = scans.SAMPLES_PER_BLOCK
) -> DataFrame:
    """Compute cycle metrics from materialized partial aggregates.

    The lines are scanned and shuffled only once.
    """
    with_blocks = scans.in_blocks(lines, "line_no", block_size)
    inputs = with_blocks.select(
        *FILE_BLOCK_KEY, *control_pieces.get_metric_input_columns()
    )
    partials = control_pieces.compute_partial_aggregates(
        workspace.repartition_by_keys(inputs, *FILE_BLOCK_KEY)
    )
    return control_pieces.merge_partial_aggregates(
        workspace.materialize_table(partials)
    )


def validate_cycles(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Validate every cycle in `lines`, whether or not its file is listed in `files`."""
    cycles = workspace.materialize_table(
        compute_cycle_metrics(lines).drop("started", "blocks")
    )
    return apply_cycle_gates(cycles, files)


@dataclass(frozen=True)
class ControlLogs(FilePerCellDataset):
    """Log lines keyed by `file_id` and `line_no`.

    File sizes can be heavily skewed, so lines are never shuffled on `file_id` alone.

    Attributes:
        lines_per_block: Maximum number of lines in a window partition.
        blocks_per_stretch: Number of blocks that are always written to the same output file.
    """

    name = "control"
    profile = PROFILE

    lines_per_block: int = scans.SAMPLES_PER_BLOCK
    blocks_per_stretch: int = 32

    def samples(self) -> DataFrame:
        """Return the log lines, pre-filtered to the selected files only if that needs no shuffle.

        Otherwise, lines from unselected files are dropped downstream.
        """
        file_ids = self.files.select("file_id")
        return (
            self._content_of(file_ids)
            if workspace.can_broadcast(file_ids)
            else self.content
        )

    def verdicts(self) -> DataFrame:
        return validate_cycles(self.samples(), self.files).filter(
            all_not_null(*self.labels)
        )

    def convert(self) -> DataFrame:
        cycles, block_range, cycle_range = self._stored_cycles()
        # Union the cycle metadata with the lines, since a join would impose its own partitioning.
        cycle_metadata = self._tickets(cycles, cycle_range)
        combined = self._readings().unionByName(
            cycle_metadata, allowMissingColumns=True
        )
        partitioned = scans.repartition_in_order(
            combined, FILE_KEY, block_range, self.blocks_per_stretch
        )

        block_window = Window.partitionBy(scans.PART, *FILE_BLOCK_KEY).orderBy(
            "sample_idx"
        )
        block_cycle_window = Window.partitionBy(
            scans.PART, *FILE_BLOCK_KEY, "cycle_number"
        )
        window_columns = {
            "last_activity": last("activity", ignorenulls=True).over(
                running_frame(block_window)
            ),
            "repeated": equal_null("sample_idx", lag("sample_idx").over(block_window)),
        }
        rest = when(
            all_not_null("last_activity"), stages.rest_after(col("last_activity"))
        )
        return (
            partitioned.withColumns(window_columns)
            .withColumn(
                "ticket", first("ticket", ignorenulls=True).over(block_cycle_window)
            )
            .filter(all_not_null("ticket", "sample_idx") & ~col("repeated"))
            .select("*", "ticket.*")
            .withColumn("time", col("time") - col("started"))
            .withColumn("charge_stage", coalesce("activity", rest, "opening_rest"))
            .select("cell.*", *COMMON_COLUMNS)
        )

    def census(self) -> DataFrame:
        # Count distinct lines with 64-bit bitmaps (one bit per line) to avoid shuffling the lines.
        n_lines = expr("bit_count(bit_or(shiftleft(1L, int(line_no & 63)))) AS longest")
        usable = all_not_null("cycle_number").alias("usable")
        bitmap_buckets = self.content.groupBy(
            "file_id", usable, shiftright("line_no", 6)
        )
        return self._census_of(bitmap_buckets.agg(n_lines))

    def _stored_cycles(
        self,
    ) -> tuple[DataFrame, Sequence[int | None], Sequence[int | None]]:
        """Return materialized cycle metrics and the block and cycle ranges observed on write."""
        blocks = col("blocks")[scans.BLOCK]
        observation = Observation()
        metrics = compute_cycle_metrics(self.samples(), self.lines_per_block).observe(
            observation,
            array(F.min(array_min(blocks)), F.max(array_max(blocks))).alias("blocks"),
            array(F.min("cycle_number"), F.max("cycle_number")).alias("numbers"),
        )
        cycles = workspace.materialize_table(metrics)
        return cycles, observation.get["blocks"], observation.get["numbers"]

    def _readings(self) -> DataFrame:
        """Return the lines in unified units, with their block index and row-level `activity`."""
        unified = capacity.from_counter_sum(PROFILE.project(self.samples()), FILE_KEY)
        reading_columns = [name for name in COMMON_COLUMNS if name != "charge_stage"]
        activity = stages.set_point_activity().alias("activity")
        with_blocks = scans.in_blocks(unified, "sample_idx", self.lines_per_block)
        return with_blocks.select(*FILE_BLOCK_KEY, *reading_columns, activity)

    def _tickets(
        self, cycles: DataFrame, cycle_range: Sequence[int | None]
    ) -> DataFrame:
        """Return one metadata row per block of each valid cycle.

        The `ticket` struct holds the cell labels, cycle start time and leading rest stage.
        """
        files = self.files
        if not workspace.can_broadcast(files):
            # A file list projected from full uploads has an inflated size estimate, and each
            # lookup would rescan the uploads.
            files = workspace.materialize_table(files)
        gate_results = apply_cycle_gates(cycles, files, cycle_range)
        valid = gate_results.filter(col("keep") & all_not_null(*self.labels))
        cell = struct(*self.labels).alias("cell")
        metadata = struct(cell, "started", "opening_rest").alias("ticket")
        return valid.select("*", inline("blocks")).select(
            *FILE_BLOCK_KEY, "cycle_number", metadata
        )

    def _content_of(self, files: DataFrame) -> DataFrame:
        file_ids = files.select("file_id")
        return look_up(
            self.content,
            file_ids,
            "semi",
            "file_id",
            "line_no",
            scans.SAMPLES_PER_BLOCK,
        )
