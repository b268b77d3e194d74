"""Two-phase aggregation of control logs that avoids shuffling a whole file or cycle to one task.

Each file is split into blocks of lines, and each block is reduced to one partial aggregate per
cycle. A block's leading rest samples have no stage yet, since that depends on earlier blocks. The
merge phase reads only the partial aggregates: it resolves those stages within each file, then
computes the metrics for each cycle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    equal_null,
    expr,
    greatest,
    isnull,
    lag,
    last,
    max_by,
    min_by,
    struct,
    when,
)

from fadeline.functions.numbers import finite, all_not_null
from fadeline.operators import capacity, gates, scans, stages
from fadeline.operators.windows import preceding_frame, running_frame, unbounded_frame
from fadeline.schema import DISCHARGE

FILE_BLOCK_KEY = ["file_id", scans.BLOCK]
FILE_CYCLE_KEY = ["file_id", "cycle_number"]

PARTIAL_AGG_KEY = dict.fromkeys(FILE_BLOCK_KEY, "bigint") | {"cycle_number": "int"}
PARTIAL_AGG_COLUMNS = PARTIAL_AGG_KEY | {
    "n_samples": "bigint",
    "n_runs": "bigint",
    "max_gap": "double",
    "capacity": "double",
    "first_stage": "int",
    "first_known_stage": "int",
    "last_stage": "int",
    "first_time": "double",
    "first_known_time": "double",
    "last_time": "double",
    "block_activity": "int",
}


def get_metric_input_columns() -> list[Column]:
    """Return the column expressions needed to validate cycles from raw lines."""
    activity = stages.set_point_activity()
    return [
        col("line_no").alias("sample_idx"),
        col("cycle_number"),
        finite("time_s").alias("time"),
        activity.alias("activity"),
        when(activity == DISCHARGE, capacity.counter_sum()).alias("discharged_ah"),
    ]


def compute_partial_aggregates(lines: DataFrame) -> DataFrame:
    """Aggregate the `get_metric_input_columns` values by block and cycle, ignoring duplicate lines.

    Leading rest samples have a null stage and do not start a run. Lines without a cycle number get
    their own group, because they contribute to `block_activity`, the last activity in the block.
    """
    block_window = Window.partitionBy(FILE_BLOCK_KEY).orderBy("sample_idx")
    last_activity = last("activity", ignorenulls=True)
    activity_columns = {
        "last_activity": last_activity.over(running_frame(block_window)),
        "block_activity": last_activity.over(unbounded_frame(block_window)),
    }
    rest = when(all_not_null("last_activity"), stages.rest_after(col("last_activity")))
    aggregations = {
        "capacity": F.max("discharged_ah"),
        "first_stage": min_by("charge_stage", "sample_idx"),
        "first_known_stage": _first_non_null("charge_stage", "sample_idx"),
        "last_stage": max_by("charge_stage", "sample_idx"),
        "first_time": min_by("time", "sample_idx"),
        "first_known_time": _first_non_null("time", "sample_idx"),
        "last_time": max_by("time", "sample_idx"),
        "block_activity": F.max("block_activity"),
    }
    return (
        lines.withColumns(activity_columns)
        .withColumn("charge_stage", coalesce("activity", rest))
        .transform(gates.with_steps, FILE_BLOCK_KEY, drop_repeats=True)
        .transform(gates.measure_cycles, FILE_BLOCK_KEY, aggregations)
        .select(*PARTIAL_AGG_COLUMNS)
    )


def merge_partial_aggregates(partials: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per cycle, with its `capacity` and gate metrics.

    `started` is the cycle's first non-null time. `blocks` lists the blocks that the cycle spans,
    each with `opening_rest`, the stage of any rest samples before the block's first activity.
    """
    preceding_blocks = preceding_frame(
        Window.partitionBy("file_id").orderBy(scans.BLOCK)
    )
    previous_activity = last("block_activity", ignorenulls=True).over(preceding_blocks)
    leading_rests = (
        partials.select(*FILE_BLOCK_KEY, "block_activity")
        .distinct()
        .select(
            *FILE_BLOCK_KEY, stages.rest_after(previous_activity).alias("opening_rest")
        )
    )
    has_leading_run = isnull("first_stage") & ~equal_null(
        "opening_rest", "first_known_stage"
    )
    resolved_columns = {
        "n_runs": col("n_runs") + has_leading_run.cast("int"),
        "first_stage": coalesce("first_stage", "opening_rest"),
        "last_stage": coalesce("last_stage", "opening_rest"),
    }
    cycle_window = Window.partitionBy(FILE_CYCLE_KEY).orderBy(scans.BLOCK)
    boundary_columns = {
        "continues_run": col("first_stage") == lag("last_stage").over(cycle_window),
        "gap_before": col("first_time") - lag("last_time").over(cycle_window),
    }
    return (
        partials.filter(all_not_null("cycle_number"))
        .join(leading_rests, FILE_BLOCK_KEY)
        .withColumns(resolved_columns)
        .withColumns(boundary_columns)
        .groupBy(FILE_CYCLE_KEY)
        .agg(
            F.sum("n_samples").alias("n_samples"),
            F.max("capacity").alias("capacity"),
            (F.sum("n_runs") - count_if("continues_run")).alias("n_runs"),
            greatest(F.max("max_gap"), F.max("gap_before")).alias("max_gap"),
            _first_non_null("first_known_time", scans.BLOCK).alias("started"),
            collect_list(struct(scans.BLOCK, "opening_rest")).alias("blocks"),
        )
    )


def _first_non_null(value_column: str, order_by: str) -> Column:
    return expr(f"min_by(`{value_column}`, nvl2(`{value_column}`, `{order_by}`, null))")
