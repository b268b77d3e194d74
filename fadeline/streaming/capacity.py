"""Charge and discharge capacity of running cycles, updated when late messages fill gaps.

Raw readings are not stored. A late message cannot fall between consecutive sequence numbers, so
consecutive messages merge into a *run* with their integral and endpoints. A full cycle is one run.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    equal_null,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from fadeline import workspace
from fadeline.datasets import live
from fadeline.functions.clocks import SECONDS_PER_HOUR, seconds_between
from fadeline.functions.numbers import all_not_null
from fadeline.operators.stages import IDLE_CURRENT_A
from fadeline.operators.windows import running_frame
from fadeline.schema import to_ddl
from fadeline.sinks.stream_tables import UpsertTable
from fadeline.streaming.repeats import ExactlyOnceJob

CYCLE_KEY = {"channel_id": "bigint", "cycle_number": "int"}
TOTAL_COLUMNS = {"n_samples": "bigint", "charge_ah": "double", "discharge_ah": "double"}
RUN_COLUMNS = {
    "first_no": "bigint",
    "last_no": "bigint",
    "first_time": "timestamp_ntz",
    "last_time": "timestamp_ntz",
    "first_current": "double",
    "inner_charge": "double",
    "inner_discharge": "double",
}

_DIRECTIONS = {"charge": 1, "discharge": -1}


def messages_to_runs(df: DataFrame) -> DataFrame:
    """Convert each message to a single-message run."""
    endpoints = ("seq_no", "seq_no", "time", "time", "current")
    runs_df = live.PROFILE.project(df).select(
        *CYCLE_KEY, *endpoints, lit(0.0), lit(0.0)
    )
    return runs_df.toDF(*CYCLE_KEY, *RUN_COLUMNS)


def integrate(runs_df: DataFrame) -> DataFrame:
    """Aggregate disjoint runs into one row per cycle with `TOTAL_COLUMNS` and merged `runs`.

    The interval between two runs always contributes to the totals, but is merged into a run only
    if their sequence numbers are contiguous. The `inner_*` integrals are in coulombs.
    """
    cycle_window = Window.partitionBy(*CYCLE_KEY).orderBy("first_no")
    boundary_columns = {
        "step_s": seconds_between(
            lag("last_time").over(cycle_window), col("first_time")
        ),
        "adjoins": equal_null(lag("last_no").over(cycle_window) + 1, "first_no"),
    }
    is_adjacent, integrals = col("adjoins"), []
    for name, sign in _DIRECTIONS.items():
        inner = col(f"inner_{name}")
        step = _coulombs(col("first_current") * sign)
        integrals.append(F.sum(inner + step).alias(name))
        integrals.append(
            F.sum(inner + when(is_adjacent, step).otherwise(0)).alias(f"inner_{name}")
        )
    return (
        runs_df.withColumns(boundary_columns)
        .withColumn("run_no", count_if(~is_adjacent).over(running_frame(cycle_window)))
        .groupBy(*CYCLE_KEY, "run_no")
        .agg(
            F.min("first_no").alias("first_no"),
            F.max("last_no").alias("last_no"),
            min_by("first_time", "first_no").alias("first_time"),
            max_by("last_time", "first_no").alias("last_time"),
            min_by("first_current", "first_no").alias("first_current"),
            *integrals,
        )
        .groupBy(*CYCLE_KEY)
        .agg(
            F.sum(col("last_no") - col("first_no") + 1).alias("n_samples"),
            *[
                (F.sum(name) / SECONDS_PER_HOUR).alias(f"{name}_ah")
                for name in _DIRECTIONS
            ],
            collect_list(struct(*RUN_COLUMNS)).alias("runs"),
        )
    )


class CycleCapacity(ExactlyOnceJob):
    """Integrates current over each running cycle, upserting only the cycles in each micro-batch."""

    @property
    def table(self) -> UpsertTable:
        return UpsertTable(
            self.spark,
            f"{self.output}/table",
            CYCLE_KEY | TOTAL_COLUMNS,
            list(CYCLE_KEY),
        )

    @property
    def ledger(self) -> UpsertTable:
        """The output table including its internal `runs` column."""
        runs_column = {"runs": f"array<struct<{to_ddl(RUN_COLUMNS)}>>"}
        return replace(self.table, columns=CYCLE_KEY | TOTAL_COLUMNS | runs_column)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return self.first_deliveries(
            stream_df.filter(all_not_null("cycle_index", "measured_at"))
        )

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        new_runs_df = workspace.materialize_table(messages_to_runs(batch_df))
        affected_df = self.ledger.read(
            before=batch_id, among=new_runs_df.select(*CYCLE_KEY).distinct()
        )
        existing_runs_df = affected_df.select(*CYCLE_KEY, inline("runs"))
        self.ledger.write_batch(
            integrate(existing_runs_df.unionByName(new_runs_df)), batch_id
        )


def _coulombs(current: Column) -> Column:
    return when(current > IDLE_CURRENT_A, current * zeroifnull("step_s")).otherwise(0.0)
