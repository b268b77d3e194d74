"""Recommended Spark settings for the jobs. None of them affects results."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # One endurance cell can account for a large share of all rows. Split skewed join partitions
    # even when that requires an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let Spark remove a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single conversion generates more classes than the default 100-entry codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to `spark-submit`."""
    builder = SparkSession.builder.appName("fadeline").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count or, if unset, one based on the core count."""
    configured = spark.conf.get(PARTITIONS_SETTING, None)
    cores = spark.sparkContext.defaultParallelism
    if configured is not None:
        return int(configured)
    return (
        cores
        if is_local(spark)
        else max(cores, int(spark.conf.get(PARTITIONS_SETTING)))
    )


def broadcast_limit(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes; a negative value means it is disabled."""
    return _bytes_setting(spark, "spark.sql.autoBroadcastJoinThreshold")


def split_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes per input partition when reading files."""
    return _bytes_setting(spark, SPLIT_SETTING)


def _bytes_setting(spark: SparkSession, key: str) -> int:
    value = spark.conf.get(key).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", value).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any of the `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
