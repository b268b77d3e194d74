"""Storage and partitioning helpers for intermediate results.

Results are written to shared storage, never to executor-local disk, so jobs survive executor loss.
"""

import math
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession

from fadeline import session

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Number of narrow rows that one task can sort or aggregate within a few hundred MB.
ROWS_PER_TASK = 1 << 20

# With these settings, each post-shuffle task holds one bucket and writes it without a sort.
_BUCKET_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.maxConcurrentOutputFileWriters": "2",
}


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    A local session falls back to a temporary directory. On a cluster the directory must be
    configured, because executors do not share a local disk.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root is None:
        if not session.is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="fadeline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def generate_unique_name() -> str:
    """Return a unique directory name that sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def resolve_output_dir(spark: SparkSession, requested: str | None = None) -> str:
    """Return `requested` if set, otherwise a new directory path under the checkpoint root."""
    return (
        requested
        or f"{get_checkpoint_root(spark).rstrip('/')}/fadeline/{generate_unique_name()}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to shared storage, truncating the lineage."""
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_table(rows: DataFrame, grouped_by: Sequence[str] = ()) -> DataFrame:
    """Materialize `rows` as Parquet, so downstream reads of a wide table can prune columns.

    If the rows were just grouped on the `grouped_by` columns, their partitions are preserved as
    buckets, so a join on those columns shuffles only the other side.
    """
    path = resolve_output_dir(rows.sparkSession)
    if grouped_by:
        return _write_bucketed_table(rows, grouped_by, path)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _write_bucketed_table(
    rows: DataFrame, bucket_cols: Sequence[str], path: str
) -> DataFrame:
    """Write bucketed Parquet via a short-lived catalog table, which Spark needs for bucketing."""
    spark = rows.sparkSession
    table_name = f"fadeline_{uuid.uuid4().hex}"
    n_buckets = spark.conf.get(session.PARTITIONS_SETTING)
    spark.sql(
        f"CREATE TABLE {table_name} ({rows.schema.toNullable().toDDL()}) USING parquet"
        f" CLUSTERED BY ({', '.join(bucket_cols)}) INTO {n_buckets} BUCKETS LOCATION :path",
        {"path": path},
    )
    try:
        with session.defaults(spark, _BUCKET_SETTINGS):
            rows.write.insertInto(table_name)
        return spark.table(table_name)
    finally:
        # The table is external, so dropping it does not delete the data files.
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` within the block. Lineage is kept, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def repartition_by_keys(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by `keys` for a step that is expensive relative to its input size.

    Without an explicit partition count, adaptive query execution (AQE) coalesces partitions by
    size, which would make decoding, curve matching and writing many small files run serially.
    """
    return rows.repartition(session.shuffle_partitions(rows.sparkSession), *keys)


def compute_num_partitions(rows: DataFrame) -> int:
    """Count `rows` and return enough partitions to hold at most about `ROWS_PER_TASK` rows each.

    AQE never splits the partitions of a sort or aggregation, so with only the session's shuffle
    partition count, task memory would grow with the input.
    """
    min_partitions = math.ceil(rows.count() / ROWS_PER_TASK)
    return max(session.shuffle_partitions(rows.sparkSession), min_partitions)


@contextmanager
def bounded_splits(scan: DataFrame) -> Iterator[None]:
    """Cap the input splits of `scan` at about `ROWS_PER_TASK` rows for actions within the block.

    A task buffers all its rows when shuffling to many partitions, and a highly compressed split
    can decompress to gigabytes. Row groups are not splittable, so a larger one is still read whole.
    """
    spark = scan.sparkSession
    original_setting = spark.conf.get(session.SPLIT_SETTING, None)
    n_rows = scan.count()
    if n_rows > ROWS_PER_TASK:
        target_bytes = math.ceil(_estimate_size_in_bytes(scan) * ROWS_PER_TASK / n_rows)
        spark.conf.set(
            session.SPLIT_SETTING, min(target_bytes, session.split_bytes(spark))
        )
    try:
        yield
    finally:
        if original_setting is None:
            spark.conf.unset(session.SPLIT_SETTING)
        else:
            spark.conf.set(session.SPLIT_SETTING, original_setting)


def repartition_if_small(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition a scan by `keys` only if it is too small to yield one input split per core."""
    spark = rows.sparkSession
    min_bytes = spark.sparkContext.defaultParallelism * session.split_bytes(spark)
    return (
        repartition_by_keys(rows, *keys)
        if _estimate_size_in_bytes(rows) < min_bytes
        else rows
    )


def can_broadcast(table: DataFrame) -> bool:
    """Whether Spark estimates the table to be within `spark.sql.autoBroadcastJoinThreshold`."""
    return _estimate_size_in_bytes(table) <= session.broadcast_limit(table.sparkSession)


def _estimate_size_in_bytes(rows: DataFrame) -> int:
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
