"""Helpers for materializing intermediate tables and joining on skewed keys."""

import math
import string
from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    lit,
    log2,
    octet_length,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    translate,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from fadeline import session, workspace

KEY_COUNT_COLUMN = "uses"
DOCUMENT_KEY = ["doc", "version"]

_NULL_ID_SENTINEL = 2**63 - 1
_SPLITS_PER_PARTITION = 16
_MIN_SPLIT_ROWS = 64
_BINS_PER_DOUBLING = 8
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def store(rows: DataFrame, grouped_by: Sequence[str] = ()) -> DataFrame:
    """Write `rows` to shared storage and read them back, letting Spark clean up shuffle files.

    Rows just aggregated on the `grouped_by` columns can be joined on them without another shuffle.
    """
    with session.defaults(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        return workspace.materialize_table(rows, grouped_by)


def collect_as_arrow(rows: DataFrame) -> pa.Table:
    """Collect a bounded-size result as an Arrow table, letting Spark clean up shuffle files."""
    with session.defaults(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        # A DataFrame captures the cleanup setting at creation, so create a new one here.
        return rows.select("*").toArrow()


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def deterministic_rand(*columns: Column | str) -> Column:
    """Hash `columns` to a pseudorandom number in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it no longer collides with a column of `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def document_key(id_col: str, text_col: str) -> list[Column]:
    """Build the `DOCUMENT_KEY` columns: the id (nulls last) and a text hash to disambiguate it."""
    doc = coalesce(col(id_col).cast("long"), lit(_NULL_ID_SENTINEL))
    return [doc.alias("doc"), xxhash64(text_col).alias("version")]


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    key: Sequence[Column],
    derive_columns: Callable[[Column], Mapping[str, Column]],
    bucketed: bool = False,
) -> DataFrame:
    """Left join `results` to `docs` and add the columns returned by `derive_columns`.

    `results` must have at most one row per `DOCUMENT_KEY`. `derive_columns` receives that row as a
    struct, or null if there is no match. Set `bucketed` to avoid shuffling `results` if it was
    stored grouped by `DOCUMENT_KEY`.
    """
    tmp_cols = [unique_column_name(docs, name) for name in ("found", *DOCUMENT_KEY)]
    packed = results.select(struct("*"), *DOCUMENT_KEY).toDF(*tmp_cols)
    result, *bucket_key = map(col, tmp_cols)
    # Spark only reuses the table's partitioning if the join keys are top-level columns.
    doc, version = bucket_key if bucketed else (result["doc"], result["version"])
    joined = docs.join(packed, (key[0] == doc) & (key[1] == version), "left")
    return joined.withColumns(dict(derive_columns(result))).drop(*tmp_cols)


def is_broadcastable(table: DataFrame) -> bool:
    """Check whether the table's measured uncompressed size fits the session's broadcast limit."""
    total_bytes = table.agg(F.sum(_row_bytes(table))).first()[0]
    return (total_bytes or 0) <= session.broadcast_limit(table.sparkSession)


def skew_aware_join(
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    vary: list[str],
    how: str = "inner",
) -> DataFrame:
    """Join `rows` to a materialized `table` whose `KEY_COUNT_COLUMN` holds each key's row count.

    The table is broadcast if its measured size is within the broadcast limit. Otherwise, hot keys
    are salted by hashing the `vary` columns. A key is only hot if it exceeds 1/16 of an average
    partition, so the number of hot keys is bounded by the partition count, not the data size.
    """
    spark = rows.sparkSession
    total_bytes, total_rows = table.agg(
        F.sum(_row_bytes(table)), F.sum(KEY_COUNT_COLUMN)
    ).first()
    if total_bytes is None or total_bytes <= session.broadcast_limit(spark):
        return rows.join(broadcast(table), keys, how)
    target_splits = _SPLITS_PER_PARTITION * session.shuffle_partitions(spark)
    n_splits = ceil(
        col(KEY_COUNT_COLUMN)
        / max(_MIN_SPLIT_ROWS, math.ceil(total_rows / target_splits))
    )
    hot_keys = (
        table.filter(n_splits > 1).select(*keys, n_splits.alias("parts")).distinct()
    )
    salt = pmod(xxhash64(*vary), coalesce("parts", lit(1)))
    salted = (
        rows.join(broadcast(hot_keys), keys, "left")
        .withColumn("salt", salt)
        .drop("parts")
    )
    replicated = table.withColumn("salt", explode(sequence(lit(0), n_splits - 1)))
    return salted.join(replicated, [*keys, "salt"], how).drop("salt")


def select_hot_keys(table: DataFrame, max_bytes: int) -> DataFrame:
    """Select the rows with the highest `KEY_COUNT_COLUMN` whose total size fits in `max_bytes`.

    The cutoff comes from a histogram with a few hundred bins, which avoids sorting the table.
    """
    count_bin = floor(log2(KEY_COUNT_COLUMN) * _BINS_PER_DOUBLING)
    histogram = table.groupBy(count_bin).agg(F.sum(_row_bytes(table))).collect()
    for bin_index, bin_bytes in sorted(histogram, reverse=True):
        max_bytes -= bin_bytes
        if max_bytes < 0:
            return table.filter(count_bin > bin_index)
    return table


def _row_bytes(table: DataFrame) -> Column:
    return sum(
        _value_bytes(table[field.name], field.dataType) for field in table.schema
    )


def _value_bytes(value: Column, kind: DataType) -> Column:
    slot = lit(8).cast("long")
    if isinstance(kind, StringType | BinaryType):
        return slot + coalesce(octet_length(value), lit(0))
    if isinstance(kind, StructType):
        return slot + sum(
            _value_bytes(value[field.name], field.dataType) for field in kind
        )
    if isinstance(kind, ArrayType):
        total = aggregate(
            value, slot, lambda acc, x: acc + _value_bytes(x, kind.elementType)
        )
        return coalesce(total, slot)
    return slot
