"""Schemas and readers for the Parquet tables in a data folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from fadeline import folders
from fadeline.functions.numbers import finite
from fadeline.schema import to_ddl

_VECTOR = "array<double>"

TABLE_COLUMNS = {
    # Listing of the raw data folder.
    "source_files": {
        "file_id": "bigint",
        "file_path": "string",
        "modified_at": "timestamp_ntz",
    },
    # Decoded contents of the listed files, one table for each laboratory layout.
    "control_log": {
        "file_id": "bigint",
        "line_no": "bigint",
        "cycle_number": "int",
        "time_s": "double",
        "ecell_v": "double",
        "current_ma": "double",
        "control_ma": "double",
        "control_v": "double",
        "q_charge_mah": "double",
        "q_discharge_mah": "double",
    },
    "clock_cells": {
        "file_id": "bigint",
        "cycles": (
            f"array<struct<system_time:array<string>,voltage_v:{_VECTOR},current_a:{_VECTOR},"
            f"temperature_c:{_VECTOR},capacity_ah:{_VECTOR}>>"
        ),
    },
    "status_cells": {
        "file_id": "bigint",
        "cycles": (
            "map<int,array<struct<status_text:string,time_s:double,voltage_v:double,"
            "current_ma:double,capacity_mah:double>>>"
        ),
    },
    "operation_cells": {
        "file_id": "bigint",
        "operations": (
            f"array<struct<op_type:string,readings:struct<time_s:{_VECTOR},voltage_v:{_VECTOR},"
            f"current_a:{_VECTOR},temperature_c:{_VECTOR}>>>"
        ),
    },
    "batch_cycles": {
        "batch": "string",
        "cell_index": "bigint",
        "cycle_pos": "bigint",
        "t_min": _VECTOR,
        "voltage_v": _VECTOR,
        "current_a": _VECTOR,
        "temperature_c": _VECTOR,
        "qc_ah": _VECTOR,
        "qd_ah": _VECTOR,
    },
    # Raw uploads, one row per file version.
    "inbox_files": {
        "upload_id": "bigint",
        "file_path": "string",
        "modified_at": "timestamp_ntz",
        "file_bytes": "binary",
    },
    # Catalogue and measurements of cells that are already in the unified layout.
    "archive_cells": {
        "cell_id": "bigint",
        "dataset": "string",
        "batch": "string",
        "cell_name": "string",
        "chemistry": "string",
        "nominal_ah": "double",
        "ambient_c": "double",
        "charge_rate": "double",
        "continues_cell_id": "bigint",
        "holdout": "boolean",
    },
    "archive_samples": {
        "cell_id": "bigint",
        "sample_idx": "bigint",
        "cycle_number": "int",
        "time_s": "double",
        "voltage_v": "double",
        "current_a": "double",
        "charge_stage": "int",
        "capacity_ah": "double",
        "temperature_c": "double",
    },
    # Messages from running tests.
    "live_feed": {
        "channel_id": "bigint",
        "seq_no": "bigint",
        "measured_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        "cycle_index": "int",
        "step_mode": "string",
        "voltage_mv": "int",
        "load_ma": "int",
        "temperature_dc": "int",
    },
}

# Maps unified signal names to archive column names.
ARCHIVE_SIGNALS = {
    "time": "time_s",
    "voltage": "voltage_v",
    "current": "current_a",
    "capacity": "capacity_ah",
    "temperature": "temperature_c",
}

CONDITION_COLUMNS = ("nominal_ah", "ambient_c", "charge_rate")


def unify_archive(archive_df: DataFrame) -> DataFrame:
    """Rename archive columns to the unified signal names and set non-finite readings to null."""
    other_columns = [
        name for name in archive_df.columns if name not in ARCHIVE_SIGNALS.values()
    ]
    signals = [
        finite(source_name).alias(name) for name, source_name in ARCHIVE_SIGNALS.items()
    ]
    return archive_df.select(*other_columns, *signals)


@dataclass(frozen=True)
class Tables:
    """Reader for a data folder that stores each table as a `<name>.parquet` file or directory."""

    spark: SparkSession
    folder: str

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return folders.exists(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        """Read a table using its declared schema."""
        return self.spark.read.schema(to_ddl(TABLE_COLUMNS[name])).parquet(
            self.path(name)
        )

    def read_as_stored(self, name: str) -> DataFrame:
        """Read a table using the schema inferred from its files, for schema validation."""
        return self.spark.read.parquet(self.path(name))

    def samples(self) -> DataFrame:
        """Read the archived samples, normalised for analysis."""
        return unify_archive(self.read("archive_samples"))

    def catalogue(self) -> DataFrame:
        """Read archived cells, setting non-finite conditions to null and null `holdout` to false."""
        return self.read("archive_cells").withColumns(
            {
                **{name: finite(name) for name in CONDITION_COLUMNS},
                "holdout": coalesce("holdout", lit(False)),
            }
        )

    def path(self, name: str) -> str:
        """Return the table's path."""
        return f"{self.folder}/{name}.parquet"
