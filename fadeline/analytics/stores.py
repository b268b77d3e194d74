"""Read-only queries for inspecting and comparing cell stores."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, row_number, when

from fadeline.analytics import curves
from fadeline.datasets.selection import Selection
from fadeline.operators.sets import union_all
from fadeline.operators.windows import cycle_window
from fadeline.schema import (
    CELL_NAME_COLUMNS,
    CELL_NAMES,
    COMMON_COLUMNS,
    conform_to_schema,
)
from fadeline.sinks.cell_store import CellStore

logger = logging.getLogger(__name__)

COMPARED_COLUMNS = (
    "charge_stage",
    "time",
    "voltage",
    "current",
    "capacity",
    "temperature",
)

_PLOT_COLUMNS = ("cycle_number", "sample_idx", "time", "voltage", "current", "capacity")
CURVE_COLUMNS = (
    CELL_NAME_COLUMNS
    | {"curve": "string"}
    | {n: COMMON_COLUMNS[n] for n in _PLOT_COLUMNS}
)


def inspect_cells(
    store: CellStore, selection: Selection, cycle_number: int
) -> DataFrame:
    """Return two curves per selected cell: the samples of one `cycle` and the capacity `fade`.

    Reads only the selected cells' partitions. Logs a warning for each cell missing the cycle.
    """
    if any(len(cell_key) != len(CELL_NAMES) for cell_key in selection.choices):
        raise ValueError("name each cell by its dataset, batch and name")
    if not selection.choices:
        return conform_to_schema(store.spark.range(0), CURVE_COLUMNS)
    samples = union_all(store.read(*cell_key) for cell_key in selection.choices)
    cycle_df = curves.cycle_curve(samples, cycle_number, (*CELL_NAMES, "cycle_number"))
    found_keys = set(map(tuple, cycle_df.select(*CELL_NAMES).distinct().collect()))
    for cell_key in selection.choices:
        if cell_key not in found_keys:
            logger.warning("cell %s has no cycle %d", "/".join(cell_key), cycle_number)
    curve_dfs = {"cycle": cycle_df, "fade": curves.capacity_fade(samples, CELL_NAMES)}
    labelled_dfs = (df.withColumn("curve", lit(name)) for name, df in curve_dfs.items())
    return conform_to_schema(union_all(labelled_dfs), CURVE_COLUMNS)


def compare_stores(
    old: CellStore, new: CellStore, tolerance: float = 1e-6
) -> DataFrame:
    """Classify each cycle in either store as `added`, `removed`, `changed` or `same`.

    Samples are matched by position within the cycle, so an offset in `sample_idx` is ignored. A
    pair differs if a signal is null on only one side or changes by more than `tolerance`. Each
    store is shuffled once, by cycle.
    """
    if dict(old.key) != dict(new.key):
        raise ValueError("the two stores name their cells by different columns")
    cycle_key = [*old.key, "cycle_number"]
    is_new = col("is_new")
    samples = union_all(
        store.read().select(
            *cycle_key, "sample_idx", *COMPARED_COLUMNS, lit(flag).alias("is_new")
        )
        for store, flag in ((old, False), (new, True))
    )
    n_old, n_new = col("n_old"), col("n_new")

    def values_differ(column: str) -> Column:
        return (count(column) == 1) | (F.max(column) - F.min(column) > tolerance)

    change_type = (
        when(n_old == 0, "added")
        .when(n_new == 0, "removed")
        .when((n_old == n_new) & (col("n_differing") == 0), "same")
        .otherwise("changed")
    )
    return (
        samples.repartition(*cycle_key)
        .withColumn(
            "position", row_number().over(cycle_window(list(old.key), "is_new"))
        )
        .groupBy(*cycle_key, "position")
        .agg(
            count_if(~is_new).alias("n_old"),
            count_if(is_new).alias("n_new"),
            greatest(*map(values_differ, COMPARED_COLUMNS)).alias("differs"),
        )
        .groupBy(cycle_key)
        .agg(
            F.sum(n_old).alias("n_old"),
            F.sum(n_new).alias("n_new"),
            count_if((n_old == n_new) & col("differs")).alias("n_differing"),
        )
        .withColumn("change", change_type)
    )
