"""Diagnostics for choosing a stage rule and a gap limit for a new dataset."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, explode, lit

from fadeline.datasets import control
from fadeline.operators import stages


def compare_stage_rules(log_lines: DataFrame) -> DataFrame:
    """Cross-tabulate the set-point rule and both current-based rules over the same log lines."""
    stage_columns = ["control_stage", "split_stage", "fill_stage"]
    return (
        control.PROFILE.label(log_lines, control.FILE_KEY)
        .withColumnRenamed("charge_stage", "control_stage")
        .transform(stages.from_current_split, control.FILE_KEY)
        .withColumnRenamed("charge_stage", "split_stage")
        .transform(stages.from_current_fill, control.FILE_KEY)
        .withColumnRenamed("charge_stage", "fill_stage")
        .groupBy(stage_columns)
        .agg(count("*").alias("n_lines"), count_distinct("file_id").alias("n_files"))
    )


def sweep_gap_limits(
    check_results: DataFrame, limits_s: Sequence[int] = (300, 600, 1200, 3600, 7200)
) -> DataFrame:
    """Count the control cycles and files that each gap limit would keep, by capacity rule."""
    is_continuous = col("max_gap") < col("limit_s")
    is_valid = is_continuous & ~col("failed_capacity") & ~col("failed_stages")
    count_exprs = {
        "n_cycles": count("*"),
        "n_continuous": count_if(is_continuous),
        "n_kept": count_if(is_valid),
    }
    return (
        check_results.withColumn("limit_s", explode(lit(list(limits_s))))
        .groupBy("rule", "limit_s", "file_id")
        .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
        .groupBy("rule", "limit_s")
        .agg(
            *[F.sum(name).alias(name) for name in count_exprs],
            count_if(col("n_kept") > 0).alias("n_files_kept"),
        )
    )
