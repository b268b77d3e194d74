"""Folder operations on any file system accessible to the Spark session."""

import re

from pyspark.sql import DataFrame, SparkSession

from fadeline import session

_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, in the form reported by file scans."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the names of the folders directly under `path`, excluding those that Spark ignores."""
    file_system, hadoop_path = _resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    entries = file_system.listStatus(hadoop_path)
    names = (entry.getPath().getName() for entry in entries if entry.isDirectory())
    return sorted(name for name in names if not name.startswith((".", "_")))


def list_partition_numbers(spark: SparkSession, path: str, column: str) -> list[int]:
    """Return the sorted partition values of the `column=<number>` folders directly under `path`."""
    names = list_subfolders(spark, path)
    prefix = f"{column}="
    return sorted(
        int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
    )


def create(spark: SparkSession, path: str) -> None:
    """Create a folder and any missing parents."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.mkdirs(hadoop_path)


def read_tree(
    spark: SparkSession, path: str, file_format: str, **options: str | bool
) -> DataFrame:
    """Recursively load many small folders written by Spark; for others, see `files.list_files`.

    Limits listing parallelism, since launching one task per folder costs more than the listing.
    """
    listing_tasks = str(spark.sparkContext.defaultParallelism)
    with session.defaults(spark, {_LISTING_PARALLELISM_CONF: listing_tasks}):
        return spark.read.load(
            _escape_glob(path), file_format, recursiveFileLookup=True, **options
        )


def get_small_file_options(spark: SparkSession) -> dict[str, str]:
    """Return writer options that speed up writing many small Parquet files to local disk.

    On the local file system, Hadoop writes a checksum sidecar for every file. This takes a third of
    the write time even though Parquet pages have their own checksums. Other file systems are
    unaffected by these options.
    """
    if spark._jsc.hadoopConfiguration().get("fs.file.impl"):
        return {}
    return {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }


def _escape_glob(path: str) -> str:
    """Escape the characters that Spark's readers would interpret as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
