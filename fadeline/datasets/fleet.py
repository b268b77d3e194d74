"""Load, convert and reconcile multiple datasets."""

from collections.abc import Iterable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    lit,
    posexplode,
    to_json,
    when,
)

from fadeline import workspace
from fadeline.datasets.base import Dataset
from fadeline.datasets.batch import BatchCells
from fadeline.datasets.clock import ClockCells
from fadeline.datasets.control import ControlLogs
from fadeline.datasets.operation import OperationCells
from fadeline.datasets.selection import Selection
from fadeline.datasets.status import StatusCells
from fadeline.functions.numbers import finite
from fadeline.operators.sets import union_all
from fadeline.schema import CELL_NAME_COLUMNS, conform_to_schema
from fadeline.sources.listing import select_latest_files
from fadeline.sources.tables import TABLE_COLUMNS, Tables
from fadeline.sources.uploads import content_column

CONTENT_TABLES = {
    "control": "control_log",
    "clock": "clock_cells",
    "status": "status_cells",
    "operation": "operation_cells",
    "batch": "batch_cycles",
}
DATASETS = tuple(CONTENT_TABLES)

FILE_PER_CELL_DATASETS = {
    cls.name: cls for cls in (ControlLogs, ClockCells, StatusCells, OperationCells)
}

FAULT_COLUMNS = {
    "dataset": "string",
    "file_id": "bigint",
    "batch": "string",
    "cell_index": "bigint",
    "record_pos": "bigint",
    "fault": "string",
    "shortest": "int",
    "longest": "int",
    "record_json": "string",
}
GATE_FLAGS = ("failed_gap", "failed_stages", "failed_capacity")


def get_content_table_name(dataset: str) -> str:
    """Return the name of the table that holds a dataset's raw content."""
    if dataset not in CONTENT_TABLES:
        raise ValueError(
            f"unknown dataset {dataset!r}; choose from {', '.join(DATASETS)}"
        )
    return CONTENT_TABLES[dataset]


def from_tables(tables: Tables, names: Iterable[str] = DATASETS) -> list[Dataset]:
    """Load the named datasets from a data folder, using the latest files in the source listing."""

    @cache
    def get_latest_files() -> DataFrame:
        return workspace.materialize(select_latest_files(tables.read("source_files")))

    def load(name: str) -> Dataset:
        content = tables.read(get_content_table_name(name))
        if name not in FILE_PER_CELL_DATASETS:
            return BatchCells(content)
        return FILE_PER_CELL_DATASETS[name](
            content, get_latest_files().filter(col("dataset") == name)
        )

    return [load(name) for name in dict.fromkeys(names)]


def from_uploads(
    uploads: DataFrame, labels: Sequence[str] = ("upload_id",)
) -> list[Dataset]:
    """Build one dataset per layout from decoded uploads, treating each upload as a cell."""
    datasets = []
    for name in (
        name
        for name in FILE_PER_CELL_DATASETS
        if content_column(name) in uploads.columns
    ):
        accepted = uploads.filter(
            (col("layout") == name) & (col("status") == "accepted")
        )
        accepted = accepted.withColumn("file_id", col("upload_id"))
        files = accepted.select(*dict.fromkeys(["file_id", "file_path", *labels]))
        datasets.append(
            FILE_PER_CELL_DATASETS[name](
                _as_content_table(accepted, name), files, labels
            )
        )
    return datasets


def select(datasets: Iterable[Dataset], selection: Selection) -> list[Dataset]:
    """Filter each dataset to the selected cells."""
    return [
        dataset.only(
            workspace.materialize_table(dataset.cells().filter(selection.matches()))
        )
        for dataset in datasets
    ]


def convert(datasets: Iterable[Dataset]) -> DataFrame:
    """Convert each dataset to unified samples and union the results."""
    return union_all(dataset.convert() for dataset in datasets)


def cells(datasets: Iterable[Dataset]) -> DataFrame:
    """Return the cells included in a conversion of the datasets."""
    return union_all(dataset.cells() for dataset in datasets)


def find_faulty_records(datasets: Iterable[Dataset]) -> DataFrame | None:
    """Return nested records that cannot be converted, or None if no dataset has nested vectors."""
    reports = [
        faults.withColumns(
            {"dataset": lit(dataset.name), "record_json": to_json("record")}
        )
        for dataset in datasets
        if (faults := dataset.faults()) is not None
    ]
    return (
        union_all(conform_to_schema(report, FAULT_COLUMNS) for report in reports)
        if reports
        else None
    )


def find_rejected_cycles(datasets: Iterable[Dataset]) -> DataFrame:
    """Return the cycles that fail a quality gate, with a failure flag for each gate type."""
    columns = {
        **CELL_NAME_COLUMNS,
        "cycle_number": "int",
        "n_samples": "bigint",
        "max_gap": "double",
        **dict.fromkeys(GATE_FLAGS, "boolean"),
    }
    rejected = (
        conform_to_schema(dataset.verdicts().filter(~col("keep")), columns)
        for dataset in datasets
    )
    return union_all(rejected).fillna(False, list(GATE_FLAGS))


def reconcile_sample_counts(datasets: Iterable[Dataset]) -> DataFrame:
    """Break down each dataset's raw sample count into excluded, unusable, gated and written.

    The last two are counted from the flattened samples and the others from the raw records, so the
    categories add up to `n_raw` only if the conversion loses no samples.
    """
    all_counts = union_all(
        counts.withColumn("dataset", lit(dataset.name))
        for dataset in datasets
        for counts in (
            _aggregate_raw_counts(dataset.census()),
            _aggregate_gated_counts(dataset.verdicts()),
        )
    )
    count_columns = ("n_raw", "n_excluded", "n_unusable", "n_gated", "n_written")
    return all_counts.groupBy("dataset").agg(
        *[_sum_if(name).alias(name) for name in count_columns]
    )


def _aggregate_raw_counts(raw_counts: DataFrame) -> DataFrame:
    covered = col("covered")
    return raw_counts.agg(
        _sum_if("n_raw").alias("n_raw"),
        _sum_if("n_raw", ~covered).alias("n_excluded"),
        _sum_if("n_raw", covered & ~col("usable")).alias("n_unusable"),
    )


def _aggregate_gated_counts(gate_results: DataFrame) -> DataFrame:
    return gate_results.agg(
        _sum_if("n_samples", ~col("keep")).alias("n_gated"),
        _sum_if("n_samples", col("keep")).alias("n_written"),
    )


def _sum_if(column: str, condition: Column | None = None) -> Column:
    value = col(column) if condition is None else when(condition, col(column))
    return coalesce(F.sum(value), lit(0))


def _as_content_table(uploads: DataFrame, name: str) -> DataFrame:
    """Reshape decoded uploads to the schema of the dataset's content table."""
    columns = TABLE_COLUMNS[get_content_table_name(name)]
    if name != ControlLogs.name:
        return uploads.select("file_id", content_column(name)).toDF(*columns)
    logs = uploads.select("file_id", f"{content_column(name)}.*")
    zipped = arrays_zip(*logs.drop("file_id").columns)
    lines = logs.select("file_id", posexplode(zipped).alias("line_no", "line"))
    flattened = lines.select("file_id", "line_no", "line.*")
    return conform_to_schema(
        flattened.withColumn("cycle_number", finite("cycle_number")), columns
    )
