"""Read CSV logs of any size in byte-range splits, using the same decoder as uploaded files.

The first pass validates each split and counts its lines. The second reads the valid files, using
each split's line offset to number lines without shuffling them. A split boundary could fall inside
a quoted field, so a file with quoted newlines is streamed through a single task instead.
"""

from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    explode,
    greatest,
    lit,
    min_by,
    sequence,
    zeroifnull,
)

from fadeline import files, workspace
from fadeline.functions.numbers import finite
from fadeline.operators.windows import preceding_frame
from fadeline.schema import conform_to_schema
from fadeline.sources.csv_files import HEADERS, decode_log

_SPLIT_COLUMNS = {
    "file_path": "string",
    "location": "string",
    "start": "bigint",
    "end": "bigint",
    "n_lines": "bigint",
    "open_quote": "boolean",
    "reason": "string",
}
_LINE_COLUMNS = {
    "file_path": "string",
    "line_no": "bigint",
    **dict.fromkeys(HEADERS, "double"),
}


def read_logs(
    listing: DataFrame, split_size: int = 32 << 20
) -> tuple[DataFrame, DataFrame]:
    """Return the data lines of the valid files in a listing, and an error `reason` per invalid file.

    Each line has a `file_path`, a `line_no` and the control log columns. `split_size` is the number
    of bytes per split.
    """

    def validate_splits(splits: DataFrame) -> DataFrame:
        repartitioned_df = workspace.repartition_by_keys(
            conform_to_schema(splits, _SPLIT_COLUMNS), "location", "start"
        )
        validated_df = files.flat_map_rows(
            repartitioned_df,
            lambda split: [[_validate_split(split, split_size)]],
            _SPLIT_COLUMNS,
        )
        return workspace.materialize_table(validated_df)

    offsets = sequence(lit(0), greatest(lit(0), col("n_bytes") - 1), lit(split_size))
    byte_ranges = listing.withColumn("start", explode(offsets)).withColumn(
        "end", col("start") + split_size
    )
    splits = validate_splits(byte_ranges)
    unsplittable_files = (
        splits.groupBy("file_path", "location")
        .agg(F.max("end").alias("end"), bool_or("open_quote").alias("open_quote"))
        .filter(col("open_quote") & (col("end") > split_size))
    )
    if not unsplittable_files.isEmpty():
        whole_file_splits = validate_splits(
            unsplittable_files.withColumn("start", lit(0))
        )
        splits = splits.join(whole_file_splits, "file_path", "anti").unionByName(
            whole_file_splits
        )

    errors = splits.filter("reason IS NOT NULL").groupBy("file_path")
    errors = errors.agg(min_by("reason", "start").alias("reason"))
    line_offset = F.sum("n_lines").over(
        preceding_frame(Window.partitionBy("file_path").orderBy("start"))
    )
    valid_splits = splits.join(errors, "file_path", "anti").withColumn(
        "first_line", zeroifnull(line_offset)
    )
    repartitioned_df = workspace.repartition_by_keys(valid_splits, "location", "start")
    lines = files.flat_map_rows(
        repartitioned_df, lambda split: _parse_split(split, split_size), _LINE_COLUMNS
    )
    return lines.withColumn("cycle_number", finite("cycle_number").cast("int")), errors


def _validate_split(split: dict, chunk_size: int) -> dict:
    n_lines, has_open_quote, reason = 0, False, None
    for chunk in _read_split_chunks(split, chunk_size):
        has_open_quote |= b'"' in chunk and any(
            line.count(b'"') % 2 for line in chunk.split(b"\n")
        )
        try:
            n_lines += decode_log(chunk, "")[1]
        except (ValueError, pa.ArrowException) as error:
            reason = reason or f"{type(error).__name__}: {error}"
    return split | {"n_lines": n_lines, "open_quote": has_open_quote, "reason": reason}


def _parse_split(split: dict, chunk_size: int) -> Iterator[pa.Table]:
    line_offset = split["first_line"]
    for chunk in _read_split_chunks(split, chunk_size):
        columns, n_lines = decode_log(chunk, "")
        yield pa.table(
            {"line_no": np.arange(line_offset, line_offset + n_lines), **columns}
        )
        line_offset += n_lines


def _read_split_chunks(split: dict, chunk_size: int) -> Iterator[bytes]:
    """Yield the lines that start in a split as header-prefixed chunks of about `chunk_size` bytes."""
    is_multi_chunk = split["end"] - split["start"] > chunk_size
    with files.open_file(split["location"]) as file:
        header = b""
        while not header.strip(b"\xef\xbb\xbf\r\n") and (line := file.readline()):
            header += _read_until_quotes_closed(line, file)
        if split["start"] > file.tell():
            file.seek(split["start"] - 1)
            file.readline()
        yield header
        while chunk := file.read(max(0, min(chunk_size, split["end"] - file.tell()))):
            if not chunk.endswith(b"\n"):
                chunk += file.readline()
            yield header + (
                _read_until_quotes_closed(chunk, file) if is_multi_chunk else chunk
            )


def _read_until_quotes_closed(chunk: bytes, file: BinaryIO) -> bytes:
    """Extend a chunk of complete lines with more lines from `file` until its quotes are balanced."""
    lines, n_quotes = [chunk], chunk.count(b'"')
    while n_quotes % 2 and (line := file.readline()):
        lines.append(line)
        n_quotes += line.count(b'"')
    return b"".join(lines)
