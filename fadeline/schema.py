"""The unified schema: dataset > batch > cell > cycle > stage > sample."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

# Values of `charge_stage`.
UNKNOWN_STAGE = 0
CHARGE = 1
REST_AFTER_CHARGE = 2
DISCHARGE = 3
REST_AFTER_DISCHARGE = 4

# Cell names are not unique across batches and datasets, so the natural key needs all three columns.
CELL_NAME_COLUMNS = {"dataset": "string", "batch": "string", "cell_name": "string"}
CELL_NAMES = tuple(CELL_NAME_COLUMNS)

# Catalogued cells use a surrogate key instead.
CELL = ("cell_id",)
CYCLE = ("cell_id", "cycle_number")

# Columns that every dataset populates. Order a cell's samples by `sample_idx`, not `time`, because
# cycler clocks reset and jump. Units are s, V, A (positive when charging) and Ah.
COMMON_COLUMNS = {
    "sample_idx": "bigint",
    "cycle_number": "int",
    "time": "double",
    "voltage": "double",
    "current": "double",
    "charge_stage": "int",
    "capacity": "double",
}

# Columns that are null for the datasets that do not record them.
OPTIONAL_COLUMNS = {
    "temperature": "double",
    "type": "string",
    "charge_capacity": "double",
    "discharge_capacity": "double",
}

SAMPLE_COLUMNS = COMMON_COLUMNS | OPTIONAL_COLUMNS


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def to_ddl(columns: Mapping[str, str]) -> str:
    """Render a mapping of column names to SQL types as a DDL schema string."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


def conform_to_schema(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select exactly `columns`, casting each to its type and filling missing columns with nulls."""
    quoted_columns = {name: f"`{name}`" for name in df.columns}
    return df.selectExpr(
        [
            f"CAST({quoted_columns.get(name, 'NULL')} AS {sql_type}) AS `{name}`"
            for name, sql_type in columns.items()
        ]
    )


def with_cell_id(df: DataFrame) -> DataFrame:
    """Add `cell_id` as a hash of the natural key, so converted samples can be analysed directly."""
    return df.selectExpr("*", f"xxhash64({', '.join(CELL_NAMES)}) AS cell_id")


def require_columns(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Return `df` unchanged, or raise a `SchemaError` listing every missing or mistyped column."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{name} should be {sql_type} but is {actual_types.get(name, 'absent')}"
        for name, sql_type in columns.items()
        if actual_types.get(name) != sql_type
    ]
    if errors:
        raise SchemaError("; ".join(errors))
    return df
