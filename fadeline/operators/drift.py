"""Drift gate: accept a cycle only if its capacity is within tolerance of the last accepted one.

Each result depends on all earlier ones, so it cannot be expressed as a window function. However,
the state converges quickly: two runs that accept the same cycle agree from then on. Long tests are
therefore split into blocks and evaluated in parallel from speculative initial states. Blocks whose
initial state differs from the final state of the preceding blocks are re-evaluated until no
mismatches remain. The result is exact, and one extra pass is almost always enough.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, first, last, lit, zeroifnull

from fadeline import workspace
from fadeline.operators import scans
from fadeline.operators.sets import union_all
from fadeline.operators.windows import preceding_frame, running_frame

CYCLES_PER_BLOCK = 16_384

_TRACE_SCHEMA = pa.schema(
    {"anchor": pa.float64(), "k": pa.int64(), "accepted": pa.bool_()}
)


@dataclass(frozen=True)
class DriftLimits:
    """The valid capacity range and maximum drift per cycle, all in Ah."""

    lowest: float = 1.65
    highest: float = 2.51
    per_cycle: float = 0.01

    def accept(self, capacity: float, anchor: float, k: int) -> bool:
        """Return whether `capacity` is in range and within `k` cycles of drift from `anchor`."""
        in_range = self.lowest <= capacity <= self.highest
        return in_range and abs(capacity - anchor) <= k * self.per_cycle


def trace_drift(
    capacities: DataFrame,
    cell_col: str,
    limits: DriftLimits = DriftLimits(),
    block_size: int = CYCLES_PER_BLOCK,
    all_cycles: DataFrame | None = None,
    number_range: Sequence[int | None] | None = None,
) -> DataFrame:
    """Evaluate drift in cycle order, given one non-null `capacity` per cell and `cycle_number`.

    Adds `anchor` (the last accepted capacity, initially the cell's first even if out of range), `k`
    (the cycles evaluated since then, including this one) and the `accepted` flag. The tolerance
    grows with `k`, so a genuine capacity shift is eventually accepted.

    If all cycle numbers fall in one block, no reconciliation is needed and the plan is single-pass.
    That check uses `all_cycles`, a superset of the cycles that is cheaper to scan, if provided.
    Pass the minimum and maximum cycle number as `number_range` to skip the scan entirely.
    """
    with_blocks = scans.in_blocks(capacities, "cycle_number", block_size)
    with_initial_state = with_blocks.selectExpr("*", "capacity AS anchor", "1L AS k")
    trace = _evaluate_blocks(with_initial_state, [cell_col, scans.BLOCK], limits)

    if number_range is None:
        cycles = capacities if all_cycles is None else all_cycles
        number_range = cycles.selectExpr(
            "min(cycle_number)", "max(cycle_number)"
        ).first()
    min_cycle, max_cycle = number_range
    if min_cycle is not None and min_cycle // block_size != max_cycle // block_size:
        trace = _reconcile_blocks(workspace.materialize_table(trace), cell_col, limits)
    return trace.select(*capacities.columns, *_TRACE_SCHEMA.names)


def _reconcile_blocks(
    trace: DataFrame, cell_col: str, limits: DriftLimits
) -> DataFrame:
    """Re-evaluate blocks with a wrong initial state. Each pass finalises at least one per cell.

    A pass rewrites only the mismatched blocks, which are detected from one summary row per block.
    """
    block_keys = [cell_col, scans.BLOCK]
    passes = [trace.withColumn("pass_no", lit(0))]
    summaries = workspace.materialize_table(_summarize_blocks(passes[0], cell_col))
    while not (corrections := _find_boundary_mismatches(summaries, cell_col)).isEmpty():
        corrected = _evaluate_blocks(
            trace.drop(*_TRACE_SCHEMA.names).join(corrections, block_keys),
            block_keys,
            limits,
        )
        materialized = workspace.materialize_table(corrected)
        passes.append(materialized.withColumn("pass_no", lit(len(passes))))
        unchanged = summaries.join(corrections, block_keys, "anti")
        summaries = workspace.materialize_table(
            unchanged.unionByName(_summarize_blocks(passes[-1], cell_col))
        )
    if len(passes) == 1:
        return trace
    return union_all(passes).join(summaries, [*block_keys, "pass_no"], "semi")


def _evaluate_blocks(
    cycles: DataFrame, block_keys: list[str], limits: DriftLimits
) -> DataFrame:
    """Evaluate the gate on each block, using its first row's `anchor` and `k` as initial state."""
    schema = cycles.withColumn("accepted", lit(False)).schema

    def evaluate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_block, anchor, k = None, 0.0, 1
        for batch in batches:
            trace_rows = []
            columns = (
                batch.select([*block_keys, "capacity", "anchor", "k"])
                .to_pydict()
                .values()
            )
            for *key, capacity, initial_anchor, initial_k in zip(*columns):
                if key != current_block:
                    current_block = key
                    anchor = initial_anchor
                    k = initial_k
                accepted = limits.accept(capacity, anchor, k)
                trace_rows.append((anchor, k, accepted))
                anchor, k = (capacity, 1) if accepted else (anchor, k + 1)
            input_arrays = batch.drop_columns(["anchor", "k"]).columns
            trace_arrays = pa.array(trace_rows, pa.struct(_TRACE_SCHEMA)).flatten()
            yield pa.RecordBatch.from_arrays(input_arrays + trace_arrays, schema.names)

    sorted_cycles = cycles.repartition(*block_keys).sortWithinPartitions(
        *block_keys, "cycle_number"
    )
    return sorted_cycles.mapInArrow(evaluate_partition, schema)


def _summarize_blocks(trace: DataFrame, cell_col: str) -> DataFrame:
    """Return the initial and final state of each block."""
    aggregates = (
        "count(*) AS n",
        "min_by(capacity, cycle_number) AS first_capacity",
        "min_by(anchor, cycle_number) AS used_anchor",
        "min_by(k, cycle_number) AS used_k",
        "max_by(capacity, if(accepted, cycle_number, null)) AS left_anchor",
        "max_by(if(accepted, 1, k + 1), cycle_number) AS left_k",
    )
    return trace.groupBy(cell_col, scans.BLOCK, "pass_no").agg(*map(expr, aggregates))


def _find_boundary_mismatches(summaries: DataFrame, cell_col: str) -> DataFrame:
    """Return the corrected initial state of each block that disagrees with the preceding blocks."""
    cell_window = Window.partitionBy(cell_col).orderBy(scans.BLOCK)
    # Forward-fill the anchor across blocks with no accepted cycles.
    accepted_idx = expr("nvl2(left_anchor, n_before + n - left_k, null)")
    last_anchor, last_accepted_idx = (
        last(value, ignorenulls=True).over(preceding_frame(cell_window))
        for value in ("left_anchor", accepted_idx)
    )
    expected_state = {
        "anchor": coalesce(
            last_anchor, first("first_capacity").over(running_frame(cell_window))
        ),
        "k": col("n_before") - coalesce(last_accepted_idx, lit(-1)),
    }
    return (
        summaries.withColumn(
            "n_before", zeroifnull(F.sum("n").over(preceding_frame(cell_window)))
        )
        .withColumns(expected_state)
        .filter("anchor != used_anchor OR k != used_k")
        .select(cell_col, scans.BLOCK, *expected_state)
    )
