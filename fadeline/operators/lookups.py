"""Lookup joins that add cell attributes while avoiding data skew from large cells."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from fadeline import workspace
from fadeline.operators import scans


def look_up(
    rows: DataFrame,
    table: DataFrame,
    how: str = "inner",
    key: str = "cell_id",
    position: str = "cycle_number",
    block_size: int = scans.CYCLES_PER_BLOCK,
) -> DataFrame:
    """Join (inner, left, semi or anti) to a lookup `table` with at most one row per `key`.

    Uses a broadcast join if the table is within the session's broadcast threshold. Otherwise the
    join key is salted with the block number of `position`. Each lookup row is replicated once per
    block of its key, so endurance cells are spread across tasks while ordinary single-block cells
    need no replication.
    """
    if workspace.can_broadcast(table):
        return rows.join(broadcast(table), key, how)
    salted_rows = scans.in_blocks(rows, position, block_size)
    salted_lookup = salted_rows.select(key, scans.BLOCK).distinct().join(table, key)
    return salted_rows.join(salted_lookup, [key, scans.BLOCK], how).drop(scans.BLOCK)


def join_cell_attributes(samples: DataFrame, table: DataFrame) -> DataFrame:
    """Inner join samples to the cell attributes in `table`, dropping unmatched samples."""
    return look_up(
        samples, table, position="sample_idx", block_size=scans.SAMPLES_PER_BLOCK
    )
