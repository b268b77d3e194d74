"""Utilities for running NumPy and Arrow code over a column in size-bounded slices."""

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_SIZE = 1 << 20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000


def get_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list; 0 for null."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_func(values).fill_null(0).to_numpy().astype(np.int64)


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + size)` for each start and size."""
    bounds = offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def sum_segments(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of `values` in double precision; empty segments sum to 0."""
    sums, non_empty = np.zeros(len(sizes)), sizes > 0
    sums[non_empty] = np.add.reduceat(
        values, offsets(sizes)[:-1][non_empty], dtype=np.float64
    )
    return sums


def slice_by_size(sizes: np.ndarray, limit: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield consecutive slices totalling at most `limit`; an oversized item gets its own slice."""
    bounds, start = offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def sliced_udf(
    func: Callable, return_type: str, limit: int = SLICE_SIZE
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` on slices bounded by the size of its first argument.

    `func` takes Arrow arrays and returns one value per row, of the DDL type `return_type`.
    """
    _limit_arrow_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for chunk in slice_by_size(get_lengths(columns[0]), limit):
                yield pa.array(func(*(column[chunk] for column in columns)), arrow_type)
        pa.default_memory_pool().release_unused()

    return arrow_udf(process_batches, spark_type)


def map_slices(
    df: DataFrame, func: Callable, schema: str, size_col: str, limit: int = SLICE_SIZE
) -> DataFrame:
    """Apply `func` to slices of `df`, bounded by the size of the values in `size_col`.

    `func` takes a record batch and returns the columns of the DDL `schema`, with any row count.
    """
    _limit_arrow_batch_size(df.sparkSession)
    output_schema = to_arrow_schema(schema)

    def process_batches(batches):
        for batch in batches:
            for chunk in slice_by_size(get_lengths(batch[size_col]), limit):
                yield pa.record_batch(list(func(batch[chunk])), schema=output_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_batches, schema)


def to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return pa.schema(to_arrow_type(DataType.fromDDL(ddl)))


def broadcast_with_class(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object together with its class, so that executors need not import it.

    Each Python worker deserialises it once. The caller is responsible for bounding its size.
    """
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the maximum Arrow batch size, unless the session already sets it.

    A default 64 MB batch has several off-heap copies, in both the JVM and the Python worker.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, _BATCH_BYTES)


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)
