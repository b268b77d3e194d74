"""Exact substring deduplication: remove long repeated word sequences using suffix automata.

The corpus is matched against itself and partitioned into shards by `reference_shards`. A suffix
automaton is built for each shard, and candidate text is streamed through it to compute matching
statistics. The automata of the hottest shards are broadcast, up to a fixed size limit, to avoid
shuffling heavily duplicated passages. The total size of the automata grows with the corpus, so the
remaining shards are matched using a shuffle.
"""

import math
from collections import defaultdict
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    flatten,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

from fadeline import workspace
from fadeline.llm import tables
from fadeline.llm.batches import (
    to_arrow_schema,
    as_bytes,
    map_slices,
    broadcast_with_class,
    sliced_udf,
)
from fadeline.llm.reference_shards import shard_passages
from fadeline.llm.spans import merge_spans
from fadeline.llm.suffix_automaton import SuffixAutomaton
from fadeline.llm.tables import DOCUMENT_KEY

_SPANS_TYPE = "array<struct<first_word:int, stop_word:int>>"
_MATCH_SCHEMA = f"doc long, version long, spans {_SPANS_TYPE}"
_RESULT_TYPE = f"struct<kept:binary, n_words:long, n_removed:long, spans:{_SPANS_TYPE}>"

_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])
_MAX_BROADCAST_SHARDS = 1024
_MAX_SPLIT_SHARDS = 100_000


def remove_repeated_substrings(
    docs: DataFrame,
    min_words: int = 35,
    *,
    shard_words: int = 8192,
    crowd: int = 32,
    broadcast_bytes: int = 1 << 20,
    group_bytes: int = 1 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove repeated passages and add `n_words`, `n_removed` and the removed word `spans`.

    Words are split on ASCII whitespace and compared exactly. A word and its trailing whitespace
    are removed if it is part of a sequence of `min_words` words that also occurs at any other
    position, in the same row or another. All occurrences are removed, including the first, so
    sufficiently long duplicate rows lose all their words. Null text stays null and has zero words.

    The tuning parameters affect performance only. `shard_words` is the shard size in words.
    `crowd` is the occurrence count at which an anchor is considered hot. `broadcast_bytes` limits
    the reference text whose automata are broadcast (about 60 bytes of memory per byte of text).
    `group_bytes` is the amount of text matched by each replica of a non-broadcast automaton.
    Hashes are only used for routing, so a collision never causes a word to be removed.
    """
    key = tables.document_key(id_col, text_col)
    text = col(text_col).cast("string")
    passages = shard_passages(
        docs.select(*key, text.alias("text")), min_words, shard_words, crowd
    )
    size = octet_length("words")
    shard_stats = tables.store(
        passages.groupBy("shard").agg(
            F.sum(size).alias("demand"),
            F.sum(when(col("is_reference"), size).otherwise(0)).alias("reference"),
        )
    )
    is_broadcast = col("shard").isin(
        _select_broadcast_shards(shard_stats, broadcast_bytes)
    )
    matches = _match_by_broadcast(passages.filter(is_broadcast), min_words).union(
        _match_by_shuffle(
            passages.filter(~is_broadcast), shard_stats, min_words, group_bytes
        )
    )
    doc_spans = matches.groupBy(DOCUMENT_KEY).agg(
        flatten(collect_set("spans")).alias("spans")
    )

    def build_output_columns(doc_matches: Column) -> dict[str, Column]:
        result = sliced_udf(_remove_spans_batch, _RESULT_TYPE)(
            text, doc_matches["spans"]
        )
        stats = {name: result[name] for name in ("n_words", "n_removed", "spans")}
        return {text_col: coalesce(result["kept"].cast("string"), text), **stats}

    return tables.join_document_results(
        docs, tables.store(doc_spans), key, build_output_columns
    )


def _select_broadcast_shards(shard_stats: DataFrame, budget: int) -> list[int]:
    """Select the hottest shards whose combined reference text fits in `budget` bytes."""
    selected = []
    for row in shard_stats.orderBy(desc("demand"), "shard").take(_MAX_BROADCAST_SHARDS):
        if row.reference <= budget:
            selected.append(row.shard)
            budget -= row.reference
    return selected


def _match_by_broadcast(passages: DataFrame, min_words: int) -> DataFrame:
    references = defaultdict(list)
    for shard, words in (
        passages.filter("is_reference").select("shard", "words").collect()
    ):
        references[shard].append(bytes(words))
    automata = {shard: SuffixAutomaton(texts) for shard, texts in references.items()}
    automata_bc = broadcast_with_class(passages.sparkSession, automata)
    return map_slices(
        passages,
        lambda batch: _find_repeated_spans(batch, automata_bc.value, min_words),
        _MATCH_SCHEMA,
        "words",
    )


def _match_by_shuffle(
    passages: DataFrame, shard_stats: DataFrame, min_words: int, group_bytes: int
) -> DataFrame:
    """Shuffle passages by shard and match them, salting hot shards and replicating their automata."""
    total_bytes = shard_stats.agg(F.sum("demand")).first()[0] or 0
    n_splits = ceil(
        col("demand") / max(group_bytes, math.ceil(total_bytes / _MAX_SPLIT_SHARDS))
    )
    hot_shards = shard_stats.filter(n_splits > 1).select(
        "shard", n_splits.alias("parts")
    )
    salt = pmod(xxhash64("doc", "first"), col("parts"))
    all_salts = sequence(lit(0), col("parts") - 1)
    target_salts = when(col("is_reference"), all_salts).otherwise(array(salt))
    salted = (
        passages.join(broadcast(hot_shards), "shard", "left")
        .fillna({"parts": 1})
        .withColumn("part", explode(target_salts))
        .withColumn("is_matched", col("part") == salt)
    )
    schema = to_arrow_schema(_MATCH_SCHEMA)

    def match_group(group: pa.Table) -> pa.Table:
        reference = group["words"].filter(group["is_reference"]).to_pylist()
        automata = {group["shard"][0].as_py(): SuffixAutomaton(reference)}
        probes = group.filter(group["is_matched"])
        return pa.table(
            _find_repeated_spans(probes, automata, min_words), schema=schema
        )

    groups = workspace.repartition_by_keys(salted, "shard", "part").groupBy(
        "shard", "part"
    )
    return groups.applyInArrow(match_group, _MATCH_SCHEMA)


def _find_repeated_spans(
    passages, automata: Mapping[int, SuffixAutomaton], min_words: int
) -> list:
    """Return each passage's repeated spans as document word offsets, scanning duplicates once."""
    probes = list(zip(passages["shard"].to_pylist(), passages["words"].to_pylist()))
    spans_by_probe = {
        (shard, words): automata[shard].repeated_spans(words, min_words)
        for shard, words in set(probes)
    }
    spans = [
        [(offset + start, offset + stop) for start, stop in spans_by_probe[probe]]
        for probe, offset in zip(probes, passages["first"].to_pylist())
    ]
    return [*passages.select(DOCUMENT_KEY).columns, spans]


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> list[tuple]:
    return [
        _remove_spans(text, matches)
        for text, matches in zip(as_bytes(texts), spans.to_pylist())
    ]


def _remove_spans(text: bytes, matches: list[dict] | None) -> tuple:
    """Return one `_RESULT_TYPE` row. Unchanged text is returned as None to avoid transferring it."""
    if not matches:
        return None, len(text.split()), 0, []
    in_word = _IS_WORD_BYTE[np.frombuffer(b" " + text, np.uint8)]
    word_starts = np.append(np.flatnonzero(in_word[1:] > in_word[:-1]), len(text))
    spans = merge_spans((span["first_word"], span["stop_word"]) for span in matches)
    boundaries = [0, *word_starts[np.ravel(spans)], len(text)]
    cleaned = b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    return (
        cleaned,
        len(word_starts) - 1,
        sum(stop - start for start, stop in spans),
        spans,
    )
