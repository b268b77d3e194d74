"""Partition a corpus into small reference shards so that identical word windows are co-located.

Streaming every document through every shard would be quadratic. Instead, each window is keyed by
its *anchor*, the short word n-gram in it with the smallest hash (Schleimer et al., "Winnowing").
Identical windows have identical anchors, so a window whose anchor occurs once is unique and needs
no shard. All other windows are sharded by their anchor's first occurrence.

A hot anchor would produce an unbounded shard, so its windows are keyed by their own hashes instead.
Only two occurrences of each are added to the reference; the rest are just matched against it.
"""

import math
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    shiftleft,
    shiftright,
    size,
    struct,
    xxhash64,
)

from fadeline.llm import tables
from fadeline.llm.batches import (
    as_bytes,
    get_lengths,
    map_slices,
    offsets,
    concat_ranges,
)
from fadeline.llm.tables import DOCUMENT_KEY

# A run is a document's consecutive windows that start at word positions in [`first`, `stop`).
_RUN_SCHEMA = "doc long, version long, key long, first int, stop int"
_PASSAGE_SCHEMA = (
    "doc long, version long, first int, shard long, is_reference boolean, words binary"
)

# Positions in the same 2 ** 10 word block of a document map to one shard, keeping passages long.
_POSITION_BLOCK_BITS = 10
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shard_passages(
    docs: DataFrame, window: int, words_per_shard: int, max_anchor_count: int
) -> DataFrame:
    """Extract candidate duplicate passages from `docs`, which has `DOCUMENT_KEY` and `text`.

    Each passage has its document key, the position of its `first` word, its `words` and its
    `shard`. A window belongs to at most one passage. All occurrences of a repeated window go to the
    same shard, and at least two are in passages marked `is_reference`. Reference passages total
    about `words_per_shard` words per shard.
    """
    anchor = math.ceil(window / 3)
    anchor_runs = map_slices(
        docs,
        partial(_build_anchor_runs, window=window, anchor=anchor),
        _RUN_SCHEMA,
        "text",
    )
    runs, anchor_stats = _shared_runs(anchor_runs)
    runs_by_doc = _collect_runs_by_document(runs, col("uses") <= max_anchor_count)
    candidates = tables.store(docs.join(runs_by_doc, DOCUMENT_KEY))

    hot_anchor_docs = candidates.withColumn(
        "runs", F.filter("runs", lambda run: ~run.is_reference)
    )
    window_runs = map_slices(
        hot_anchor_docs.filter(size("runs") > 0),
        partial(_split_runs_into_windows, window=window),
        _RUN_SCHEMA,
        "text",
    )
    repeated_windows, window_stats = _shared_runs(
        window_runs, F.max(_run_position_key()).alias("last_place")
    )
    windows_by_doc = _collect_runs_by_document(
        repeated_windows,
        _run_position_key().isin(col("first_place"), col("last_place")),
    )
    all_runs = concat(
        F.filter("runs", lambda run: run.is_reference), coalesce("finer", array())
    )
    docs_with_runs = candidates.join(
        windows_by_doc.withColumnRenamed("runs", "finer"), DOCUMENT_KEY, "left"
    )

    n_runs = (
        anchor_stats.filter(col("uses") <= max_anchor_count)
        .agg(F.sum("uses"))
        .first()[0]
        or 0
    )
    n_reference_words = n_runs * (window - anchor + 2) / 2 + 2 * window_stats.count()
    extract = partial(
        _extract_passages,
        window=window,
        n_shards=int(n_reference_words // words_per_shard) + 1,
    )
    docs_with_runs = docs_with_runs.select(
        *DOCUMENT_KEY, "text", all_runs.alias("runs")
    )
    return tables.store(map_slices(docs_with_runs, extract, _PASSAGE_SCHEMA, "text"))


def _run_position_key() -> Column:
    """Encode a run's document and start position as one long, so a document's runs sort together."""
    return shiftleft(F.hash(*DOCUMENT_KEY).cast("long"), 32) + col("first")


def _shared_runs(runs: DataFrame, *extra_aggs: Column) -> tuple[DataFrame, DataFrame]:
    """Return runs with duplicate keys joined to per-key statistics, and the statistics table."""
    runs = tables.store(runs)
    key_stats = runs.groupBy("key").agg(
        count("*").alias("uses"),
        F.min(_run_position_key()).alias("first_place"),
        *extra_aggs
    )
    duplicate_keys = tables.store(key_stats.filter("uses > 1"))
    return (
        tables.skew_aware_join(runs, duplicate_keys, ["key"], vary=["doc", "first"]),
        duplicate_keys,
    )


def _collect_runs_by_document(runs: DataFrame, is_reference: Column) -> DataFrame:
    block_hash = xxhash64(shiftright("first_place", _POSITION_BLOCK_BITS))
    run = struct(
        "first", "stop", block_hash.alias("stretch"), is_reference.alias("is_reference")
    )
    return tables.store(runs.groupBy(DOCUMENT_KEY).agg(collect_set(run).alias("runs")))


def _hash_word_ngrams(
    texts: pa.Array, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hash at each word of the concatenated texts, and each text's word count."""
    words = [text.split() for text in as_bytes(texts)]
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, chain.from_iterable(words)), np.uint64
    )
    ngram_hashes = word_hashes.copy()
    for offset in range(1, ngram_size):
        ngram_hashes *= _HASH_MULTIPLIER
        ngram_hashes[:-offset] += word_hashes[offset:]
    return ngram_hashes.view(np.int64), np.array(
        [len(text_words) for text_words in words]
    )


def _build_anchor_runs(docs: pa.RecordBatch, window: int, anchor: int) -> list:
    """Build one run for each sequence of consecutive windows that share an anchor position."""
    min_hashes, n_words = _hash_word_ngrams(docs["text"], anchor)
    min_positions = np.arange(len(min_hashes))
    span = 1
    n_candidates = window - anchor + 1
    while span < n_candidates:
        step = min(span, n_candidates - span)
        min_positions = np.where(
            min_hashes[step:] < min_hashes[:-step],
            min_positions[step:],
            min_positions[:-step],
        )
        min_hashes = np.minimum(min_hashes[step:], min_hashes[:-step])
        span += step
    doc_offsets = offsets(n_words)
    window_starts = concat_ranges(doc_offsets[:-1], np.maximum(n_words - window + 1, 0))
    run_starts = np.flatnonzero(np.diff(min_positions[window_starts], prepend=-1))
    row = np.searchsorted(doc_offsets, window_starts[run_starts], "right") - 1
    first = window_starts[run_starts] - doc_offsets[row]
    stop = first + np.diff(run_starts, append=len(window_starts))
    return [
        *docs.select(DOCUMENT_KEY).take(row).columns,
        min_hashes[window_starts[run_starts]],
        first,
        stop,
    ]


def _run_columns(docs: pa.RecordBatch) -> list[np.ndarray]:
    """Return the row index and fields of every run, sorted by row and position."""
    row = np.repeat(np.arange(len(docs)), get_lengths(docs["runs"]))
    fields = [
        field.to_numpy(zero_copy_only=False)
        for field in docs["runs"].flatten().flatten()
    ]
    order = np.lexsort((fields[0], row))
    return [column[order] for column in (row, *fields)]


def _split_runs_into_windows(docs: pa.RecordBatch, window: int) -> list:
    """Split runs into single-window runs, keyed by the hash of the full window."""
    hashes, n_words = _hash_word_ngrams(docs["text"], window)
    row, first, stop, _, _ = _run_columns(docs)
    row = np.repeat(row, stop - first)
    first = concat_ranges(first, stop - first)
    keys = hashes[offsets(n_words)[row] + first]
    return [*docs.select(DOCUMENT_KEY).take(row).columns, keys, first, first + 1]


def _extract_passages(docs: pa.RecordBatch, window: int, n_shards: int) -> list:
    """Merge adjacent runs with the same shard and `is_reference` flag, and extract their words."""
    row, first, stop, block_hash, is_reference = _run_columns(docs)
    shard = block_hash % n_shards
    is_start = np.ones(len(row), bool)
    is_start[1:] = (first[1:] != stop[:-1]) | np.diff([row, shard, is_reference]).any(
        axis=0
    )
    row, first, stop = row[is_start], first[is_start], stop[np.roll(is_start, -1)]
    words = [text.split() for text in as_bytes(docs["text"])]
    passages = [
        b" ".join(words[i][start : end + window - 1])
        for i, start, end in zip(row, first, stop)
    ]
    keys = docs.select(DOCUMENT_KEY).take(row).columns
    return [*keys, first, shard[is_start], is_reference[is_start], passages]
