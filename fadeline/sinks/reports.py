"""Write-once output tables for a run: features, reports and quarantined input."""

import logging

from pyspark.sql import DataFrame

from fadeline import workspace

logger = logging.getLogger(__name__)


def write_table(df: DataFrame, table_dir: str) -> DataFrame:
    """Write `df` to a new `run=<time>` partition under `table_dir` and read it back.

    Earlier runs are never overwritten, so quarantine tables keep their history.
    """
    path = f"{table_dir}/run={workspace.generate_unique_name()}"
    df.write.parquet(path)
    logger.info("wrote %s", path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def quarantine(df: DataFrame, output_dir: str, kind: str) -> DataFrame:
    """Write invalid records under `<output_dir>/quarantine/<kind>` and read them back."""
    return write_table(df, f"{output_dir}/quarantine/{kind}")
