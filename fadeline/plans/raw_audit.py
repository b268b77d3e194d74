"""Jobs that audit raw data and explain how a conversion would process it."""

from pyspark.sql import DataFrame, SparkSession

from fadeline import workspace
from fadeline.analytics import tuning
from fadeline.conversion.publish import get_rejected_files
from fadeline.datasets import control, fleet, operation
from fadeline.datasets.batch import BatchCells
from fadeline.sinks.reports import quarantine
from fadeline.sources import listing, uploads
from fadeline.sources.tables import Tables


def discover_cell_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the list of cells to convert from the raw folder's file listing.

    Returns every file with the dataset, batch and cell parsed from its path. If several files map
    to one cell, only the latest is `selected`. Notes, backups and nested folders are never selected.
    """
    return listing.work_list(Tables(spark, data_dir).read("source_files"))


def validate_inbox_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate every upload against its layout and quarantine unreadable files.

    Returns one row per upload with its format, size, record count and status: accepted,
    rejected (with a reason) or skipped (if its path matches no known layout).
    """
    validation_results = workspace.materialize(
        uploads.validate_uploads(uploads.read_uploads(spark, data_dir))
    )
    quarantine(
        get_rejected_files(validation_results),
        workspace.resolve_output_dir(spark, output),
        "files",
    )
    return validation_results.select(
        "upload_id", "format", "status", "n_bytes", "n_records", "reason"
    )


def validate_nested_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine cycles and operations with mismatched array lengths or malformed timestamps.

    Returns each invalid record's location, failure reason, and minimum and maximum array length.
    The quarantine table also stores the record itself.
    """
    nested_datasets = fleet.from_tables(
        Tables(spark, data_dir), ["clock", "operation", "batch"]
    )
    invalid_records = fleet.find_faulty_records(nested_datasets)
    return quarantine(
        invalid_records, workspace.resolve_output_dir(spark, output), "records"
    ).drop("record_json")


def label_control_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every raw log line with its stage, without applying quality gates.

    Stages are derived from the set points. A rest is labelled by the preceding charge or discharge
    in the file, even if that is in an earlier cycle. Duplicate lines are removed.
    """
    return control.label_lines(Tables(spark, data_dir).read("control_log"))


def control_cycle_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every raw control cycle's capacity, stage run count and maximum time gap.

    The file's folder determines the capacity `rule`. A cycle is kept if it passes the capacity
    check, has exactly four stage runs, and has no gap of 600 s or more.
    """
    return _control_verdicts(Tables(spark, data_dir)).select(
        "file_id",
        "cycle_number",
        "rule",
        "capacity",
        "capacity_ok",
        "n_runs",
        "max_gap",
        "keep",
    )


def capacity_drift_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the drift gate, which requires a capacity close to that of the last accepted cycle.

    Returns every discharged cycle under the drift rule with the `anchor` and tolerance count `k`
    used to validate it. These explain rejections that look arbitrary in isolation.
    """
    tables = Tables(spark, data_dir)
    capacities = control.compute_cycle_capacities(tables.read("control_log"))
    return control.trace_drift_gate(capacities, _file_paths(tables)).drop(
        "file_path", "rule"
    )


def operation_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every recorded operation with its cycle and whether the conversion uses it.

    Only non-empty charges and discharges with equal-length arrays are used. Each used charge starts
    a new cycle.
    """
    return operation.index_operations(Tables(spark, data_dir).read("operation_cells"))


def batch_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cells and cycles in each multi-cell batch, with and without the known-bad cells.

    These are raw counts, before any stitching or filtering, for verifying a download against its
    documentation.
    """
    return BatchCells(Tables(spark, data_dir).read("batch_cycles")).counts()


def continuation_seams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cycle number offset and the capacity before and after each test continuation.

    A large capacity jump at the boundary suggests that the wrong records were paired.
    """
    boundaries = BatchCells(Tables(spark, data_dir).read("batch_cycles")).seams()
    return boundaries.drop("target_batch", "donor_batch")


def rejected_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every cycle that a conversion drops, with the quality gates that it failed.

    Each row has the cycle's size, its maximum gap, and flags for the gap, stage and capacity checks.
    Records dropped before the gates are counted by `conversion_balance` instead.
    """
    datasets = fleet.from_tables(Tables(spark, data_dir))
    return fleet.find_rejected_cycles(
        dataset for dataset in datasets if dataset.profile.gates
    )


def conversion_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw sample counts by outcome: excluded, unusable, dropped by a gate, or written.

    Returns one row per dataset, in which the four categories sum to the raw sample count.
    """
    return fleet.reconcile_sample_counts(fleet.from_tables(Tables(spark, data_dir)))


def stage_rule_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the set-point stage rule with both current-based rules on the same lines.

    Counts lines and files for each combination of the three labels. This shows the labelling
    accuracy lost when a new dataset records current but no set points.
    """
    return tuning.compare_stage_rules(Tables(spark, data_dir).read("control_log"))


def gap_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the control cycles and cells that would be retained under different gap limits.

    Returns one row per capacity rule and limit, from five minutes to two hours.
    """
    return tuning.sweep_gap_limits(_control_verdicts(Tables(spark, data_dir)))


def _control_verdicts(tables: Tables) -> DataFrame:
    return control.validate_cycles(tables.read("control_log"), _file_paths(tables))


def _file_paths(tables: Tables) -> DataFrame:
    return tables.read("source_files").select("file_id", "file_path")
