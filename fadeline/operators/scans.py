"""Cumulative and group-level aggregates for groups that are too large for one task.

A window partitioned by cell would sort an endurance test's entire history in a single task. To
avoid this skew, these operators split each group into blocks of consecutive positions. Blocks are
processed in parallel and combined using a window over just one summary row per block.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    size,
    transform,
    when,
)

from fadeline import session, workspace
from fadeline.functions import vectors
from fadeline.operators.windows import preceding_frame, running_frame, unbounded_frame
from fadeline.schema import CELL

SAMPLES_PER_BLOCK = 16_384
CYCLES_PER_BLOCK = 1_024

BLOCK = "scan_block"
PART = "scan_part"


@dataclass(frozen=True)
class BlockAggregate:
    """A two-phase aggregate, computed per block and then over the partial results.

    `aggregate` takes a value and its position. `extend` merges the result of all preceding blocks
    with the running result in the current block; either may be null.
    """

    value: Column
    aggregate: Callable[[Column, Column], Column]
    extend: Callable[[Column, Column], Column]


def total(value: Column) -> BlockAggregate:
    """Build an aggregate for the sum of the non-null values."""
    return BlockAggregate(
        value,
        lambda col, _: F.sum(col),
        lambda acc, current: coalesce(acc + current, acc, current),
    )


def largest(value: Column) -> BlockAggregate:
    """Build an aggregate for the maximum non-null value."""
    return BlockAggregate(value, lambda col, _: F.max(col), greatest)


def earliest(value: Column) -> BlockAggregate:
    """Build an aggregate for the first non-null value by position."""
    return BlockAggregate(
        value,
        lambda col, position: min_by(col, when(col.isNotNull(), position)),
        coalesce,
    )


def latest(value: Column) -> BlockAggregate:
    """Build an aggregate for the last non-null value by position."""
    return BlockAggregate(
        value,
        lambda col, position: max_by(col, when(col.isNotNull(), position)),
        lambda acc, current: coalesce(current, acc),
    )


def in_blocks(rows: DataFrame, position: str, block_size: float) -> DataFrame:
    """Add `scan_block`, the block number of each row's position.

    The column is non-nullable so that joins on it do not infer a null filter on only one side,
    which would prevent Spark from reusing the subplan shared by both sides.
    """
    return rows.withColumn(
        BLOCK, expr(f"coalesce(floor(`{position}` / {block_size}D), 0)")
    )


def repartition_in_order(
    rows: DataFrame,
    keys: Sequence[str],
    block_bounds: Sequence[int | None],
    chunk_size: int,
) -> DataFrame:
    """Repartition `in_blocks` output, keeping each group's blocks ordered across partitions.

    Range partitioning would also do this, but it evaluates its input twice in order to sample it.
    Here each group starts in its hash partition and advances one partition every `chunk_size`
    blocks. A multiple of `chunk_size` is used if `block_bounds`, the lowest and highest block of
    interest, spans more chunks than there are partitions. Adds the partition ID as `scan_part`; a
    window whose partition keys include it needs no further shuffle.
    """
    n_parts = session.shuffle_partitions(rows.sparkSession)
    first_chunk, last_chunk = ((block or 0) // chunk_size for block in block_bounds)
    chunks_per_part = (last_chunk - first_chunk) // n_parts + 1
    max_offset = (last_chunk - first_chunk) // chunks_per_part
    offset = floor(
        (F.col(BLOCK) - first_chunk * chunk_size) / (chunk_size * chunks_per_part)
    )
    part_id = pmod(
        pmod(F.hash(*keys), lit(n_parts)) + offset, lit(n_parts + max_offset)
    )
    return rows.withColumn(PART, part_id.cast("int")).repartitionById(
        n_parts + max_offset, PART
    )


def scan(
    rows: DataFrame,
    keys: Sequence[str],
    position: str,
    running: Mapping[str, BlockAggregate] | None = None,
    overall: Mapping[str, BlockAggregate] | None = None,
) -> DataFrame:
    """Add per-group aggregates: `running` through the current row, `overall` over all rows.

    The input must come from `in_blocks`, and `keys` and `position` must be non-null. The result is
    partitioned by group and block, which downstream steps can use to avoid a shuffle.
    """
    running = dict(running or {})
    overall = dict(overall or {})
    block_window = running_frame(Window.partitionBy(*keys, BLOCK).orderBy(position))
    group_window = Window.partitionBy(*keys).orderBy(BLOCK)

    partial_aggs = []
    merged_aggs = []
    block_running_aggs = {}
    results = {}
    for name, agg in (running | overall).items():
        temp_col = f"{name}_link"
        frame = (
            preceding_frame(group_window)
            if name in running
            else unbounded_frame(group_window)
        )
        partial_agg = agg.aggregate(agg.value, F.col(position))
        partial_aggs.append(partial_agg.alias(temp_col))
        merged_aggs.append(
            agg.aggregate(F.col(temp_col), F.col(BLOCK)).over(frame).alias(temp_col)
        )
        if name in running:
            block_running_aggs[name] = partial_agg.over(block_window)
            results[name] = agg.extend(F.col(temp_col), F.col(name))
        else:
            results[name] = F.col(temp_col)

    summaries = (
        rows.groupBy(*keys, BLOCK).agg(*partial_aggs).select(*keys, BLOCK, *merged_aggs)
    )
    # Use a sort-merge join: the summaries grow with the data, and it reuses the window's shuffle.
    return (
        rows.withColumns(block_running_aggs)
        .join(summaries.hint("merge"), [*keys, BLOCK])
        .withColumns(results)
        .drop(*[f"{name}_link" for name in results])
    )


def scan_cell_cycles(
    cycles: DataFrame,
    running: Mapping[str, BlockAggregate] | None = None,
    overall: Mapping[str, BlockAggregate] | None = None,
) -> DataFrame:
    """Apply `scan` over each cell's cycles. Expects one row per `cell_id` and `cycle_number`."""
    blocked = in_blocks(cycles, "cycle_number", CYCLES_PER_BLOCK)
    return scan(blocked, CELL, "cycle_number", running, overall).drop(BLOCK)


def with_neighbours(
    rows: DataFrame,
    keys: Sequence[str],
    position: str,
    block_size: int,
    n_before: int,
    n_after: int = 0,
) -> DataFrame:
    """Add `neighbours`, a sliding window around each row, as an array of structs.

    The window holds the row itself plus up to `n_before` preceding and `n_after` following rows.
    It is row-based, so gaps in `position` do not matter. Positions must be unique within a group,
    which limits each block's array to `block_size` rows. Each block is padded with the boundary
    rows of the surrounding blocks.
    """
    value_cols = [name for name in rows.columns if name not in (*keys, position)]
    blocks = (
        workspace.repartition_by_keys(
            in_blocks(rows, position, block_size), *keys, BLOCK
        )
        .groupBy(*keys, BLOCK)
        .agg(vectors.collect_ordered(position, *value_cols).alias("own"))
    )

    # Blocks are never empty, so `n` blocks on one side always contain the `n` nearest rows.
    group_window = Window.partitionBy(*keys).orderBy(BLOCK)

    def collect_boundary_rows(column: str, offsets: range) -> Column:
        boundaries = [lead(column, offset).over(group_window) for offset in offsets]
        return flatten(
            array_compact(array(vectors.head(F.col(column), 0), *boundaries))
        )

    padding = blocks.select(
        *keys,
        BLOCK,
        vectors.head(F.col("own"), n_after).alias("head"),
        vectors.tail(F.col("own"), n_before).alias("tail"),
    ).select(
        *keys,
        BLOCK,
        collect_boundary_rows("tail", range(-n_before, 0)).alias("left"),
        collect_boundary_rows("head", range(1, n_after + 1)).alias("right"),
    )

    def add_neighbours(row: Column, idx: Column) -> Column:
        start = greatest(idx - n_before, lit(0))
        return row.withField(
            "neighbours", F.slice("padded", start + 1, idx + n_after - start + 1)
        )

    block_rows = F.slice(
        transform("padded", add_neighbours), size("left") + 1, size("own")
    )
    return (
        blocks.join(padding.hint("merge"), [*keys, BLOCK])
        .withColumn("padded", concat("left", "own", "right"))
        .select(*keys, inline(block_rows))
    )
