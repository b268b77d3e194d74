"""Write a partitioned dataset of many small Parquet files to a locally mounted file system.

On such file systems, per-file overhead dominates Spark's write time: without its native library,
Hadoop spawns a process for every file and directory, and a single thread commits them all.
"""

import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from fadeline import files, folders, workspace
from fadeline.schema import to_ddl

_CODEC_SETTING = "spark.sql.parquet.compression.codec"
_CODECS = ("snappy", "gzip", "zstd")
_BATCHES_PER_GROUP = 16


def can_write_with_arrow(spark: SparkSession, root: str) -> bool:
    """Return whether `root` is locally mounted and Arrow supports the session's Parquet codec."""
    is_mounted = folders.qualify_path(spark, root).startswith("file:")
    return is_mounted and spark.conf.get(_CODEC_SETTING).lower() in _CODECS


def write_partitioned(
    df: DataFrame, root: str, key_cols: Sequence[str], sort_col: str, path_col: Column
) -> None:
    """Create `root` with one file per key in each partition of `df`, sorted by `sort_col`.

    `path_col` derives a file's relative directory from its key. File names sort by partition ID,
    and a retried task overwrites its own files. Output is staged in a hidden directory next to
    `root` and then renamed, so the commit is atomic.
    """
    spark = df.sparkSession
    # Batch nullability depends on the optimized plan, so write every column as nullable.
    schema = pa.schema(
        field.with_nullable(True) for field in to_arrow_schema(df.schema)
    )
    file_system, target_dir = files.resolve(folders.qualify_path(spark, root))
    staging_dir = f"{target_dir.rpartition('/')[0]}/.{workspace.generate_unique_name()}"
    file_system.create_dir(staging_dir)
    options = {
        "filesystem": file_system,
        "compression": spark.conf.get(_CODEC_SETTING),
        "use_dictionary": [
            name for name, sql_type in df.dtypes if sql_type in ("string", "int")
        ],
        "store_schema": False,
    }

    def write_temp_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        attempt_id = uuid.uuid4().hex
        manifest = []
        for key_values, key_batches in groupby(
            _split_batches_by_key(batches, key_cols), itemgetter(0)
        ):
            file_name = f"part-{partition_id:05d}-{len(manifest)}.parquet"
            temp_path = f"{staging_dir}/.{attempt_id}-{file_name}"
            with pq.ParquetWriter(temp_path, schema, **options) as writer:
                while row_group := [
                    batch for _, batch in islice(key_batches, _BATCHES_PER_GROUP)
                ]:
                    columns = pa.Table.from_batches(row_group).columns
                    writer.write_table(pa.table(columns, schema=schema))
            manifest.append(
                key_values | {"draft_path": temp_path, "final_name": file_name}
            )
        yield pa.RecordBatch.from_pylist(manifest, manifest_schema)

    def commit_file(entry: dict) -> list:
        partition_dir = f"{staging_dir}/{entry['folder']}"
        file_system.create_dir(partition_dir)
        file_system.move(entry["draft_path"], f"{partition_dir}/{entry['final_name']}")
        return []

    file_cols = ["draft_path", "final_name"]
    manifest_schema = pa.schema(
        [*map(schema.field, key_cols), *((name, pa.string()) for name in file_cols)]
    )
    manifest_cols = dict(df.select(*key_cols).dtypes) | dict.fromkeys(
        file_cols, "string"
    )
    manifest_df = (
        # Sort by hash first because keys with a common prefix are slow to compare.
        df.withColumn("key_hash", xxhash64(*key_cols))
        .sortWithinPartitions("key_hash", *key_cols, sort_col)
        .drop("key_hash")
        .mapInArrow(write_temp_files, to_ddl(manifest_cols))
        .select(*file_cols, path_col.alias("folder"))
    )
    files.flat_map_rows(manifest_df, commit_file, {"folder": "string"}).collect()
    file_system.open_output_stream(f"{staging_dir}/_SUCCESS").close()
    file_system.move(staging_dir, target_dir)


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch], key_cols: Sequence[str]
) -> Iterator[tuple[dict, pa.RecordBatch]]:
    """Split batches at key boundaries and yield (key values, batch slice) pairs."""
    for batch in batches:
        run_ends = {
            end
            for name in key_cols
            for end in pc.run_end_encode(batch[name]).run_ends.to_pylist()
        }
        for start, end in pairwise([0, *sorted(run_ends)]):
            yield {name: batch[name][start].as_py() for name in key_cols}, batch[
                start:end
            ]
