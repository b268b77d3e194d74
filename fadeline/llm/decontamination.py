"""Benchmark contamination detection using an Aho-Corasick automaton.

Documents and benchmark items are normalised to lower-case words separated by single spaces. The
automaton holds every word n-gram of every item, so one scan finds all matches without a shuffle.
"""

import math
import re
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    xxhash64,
)

from fadeline.llm import tables
from fadeline.llm.batches import as_bytes, broadcast_with_class, sliced_udf
from fadeline.llm.spans import merge_spans

# A word is a sequence of ASCII letters, digits and non-ASCII characters.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

_NORMALISATION_TABLE = bytes(
    byte if WORD.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()
_SCAN_RESULT_SCHEMA = (
    "struct<n_words:long, n_hit:long, item_ids:array<string>,"
    " spans:array<struct<first_word:int, stop_word:int, start:int, end:int>>>"
)


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    *,
    item_cols: Sequence[str] = ("text",),
    automaton_bytes: int = 4 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add `n_words`, `n_hit`, `item_ids`, `spans` and `contaminated` to every document.

    `items` has an `item_id` and the text columns `item_cols`, such as a question and an answer.
    Each n-gram of `window` words in these columns is a search pattern; shorter texts match whole.
    A document is contaminated if matches cover at least `min_percent` of its words. `spans` holds
    the merged matches as word and code point offsets into the original text; `item_ids` holds the
    matched item ids as sorted strings.

    A null or empty document has no words and is not contaminated; a null or empty item matches
    nothing. Duplicate items count once, and an item with a null id still matches but is omitted
    from `item_ids`. Each row of `docs` is evaluated independently.

    The automaton uses about 40 bytes of memory per pattern byte. If the patterns exceed
    `automaton_bytes`, they are sharded across several automata, at the cost of one scan per shard.
    """
    ngrams = _build_word_windows(items, item_cols, window)
    n_bytes = ngrams.agg(
        F.sum(octet_length(concat_ws("", "pattern", "item_id")))
    ).first()[0]
    n_shards = max(1, math.ceil((n_bytes or 0) / automaton_bytes))
    shard = pmod(xxhash64("pattern", "item_id"), lit(n_shards))
    null_scans = lit(None).cast(f"array<{_SCAN_RESULT_SCHEMA}>")

    def scan_shard(shard_id: int, prior_scans: Column = null_scans) -> Column:
        return _build_scan_udf(ngrams.filter(shard == shard_id))(
            col(text_col).cast("string"), prior_scans
        )

    def build_output_columns(result: Column) -> dict[str, Column]:
        n_hit = result["n_hit"]
        n_words = result["n_words"]
        columns = {
            name: result[name] for name in ("n_words", "n_hit", "item_ids", "spans")
        }
        return columns | {
            "contaminated": (n_hit > 0) & (100 * n_hit >= min_percent * n_words)
        }

    if n_shards == 1:
        return docs.withColumns(build_output_columns(scan_shard(0)))
    key = tables.document_key(id_col, text_col)
    scans = (
        tables.store(docs.select(*key, scan_shard(i).alias("scan")))
        for i in range(1, n_shards)
    )
    hits = reduce(DataFrame.union, scans).filter("scan.n_hit > 0")
    prior_scans = hits.groupBy(tables.DOCUMENT_KEY).agg(
        collect_set("scan").alias("scans")
    )
    return tables.join_document_results(
        docs,
        prior_scans,
        key,
        lambda row: build_output_columns(scan_shard(0, row["scans"])),
    )


def _build_word_windows(
    items: DataFrame, item_cols: Sequence[str], window: int
) -> DataFrame:
    """Return the word n-grams of each item, padded with spaces so that only whole words match."""
    texts = items.select(
        col("item_id").cast("string"),
        explode(array(*(col(name).cast("string") for name in item_cols))).alias("text"),
    )
    words = regexp_extract_all(tables.ascii_lower(col("text")), lit(WORD.pattern), 0)
    starts = sequence(lit(1), greatest(lit(1), size("words") - window + 1))
    ngram = array_join(F.slice("words", col("start"), window), " ")
    return (
        texts.select("item_id", words.alias("words"))
        .filter(size("words") > 0)
        .withColumn("start", explode(starts))
        .select(concat(lit(" "), ngram, lit(" ")).alias("pattern"), "item_id")
    )


def _build_scan_udf(ngrams: DataFrame):
    """Build and broadcast an automaton for `ngrams`; return a UDF of (text, prior scans)."""
    ids_by_pattern = defaultdict(set)
    for pattern, item_id in ngrams.collect():
        ids_by_pattern[pattern.encode().decode("latin-1")].add(item_id)
    automaton = ahocorasick.Automaton()
    for pattern, item_ids in ids_by_pattern.items():
        automaton.add_word(pattern, (pattern.count(" ") - 1, tuple(item_ids - {None})))
    automaton.make_automaton()
    automaton_bc = broadcast_with_class(
        ngrams.sparkSession, automaton if ids_by_pattern else None
    )

    def scan_batch(texts, prior_scans):
        pairs = zip(as_bytes(texts), prior_scans.to_pylist())
        return [
            _scan_text(automaton_bc.value, text, scans or ()) for text, scans in pairs
        ]

    return sliced_udf(scan_batch, _SCAN_RESULT_SCHEMA)


def _scan_text(automaton, text: bytes, prior_scans: Sequence[dict]) -> tuple:
    words = text.translate(_NORMALISATION_TABLE).split()
    normalised = f" {b' '.join(words).decode('latin-1')} "
    hits = [
        (span["first_word"], span["stop_word"])
        for scan in prior_scans
        for span in scan["spans"]
    ]
    item_ids = {item_id for scan in prior_scans for item_id in scan["item_ids"]}
    word_offset = position = 0
    for end, (length, matched_ids) in automaton.iter(normalised) if automaton else ():
        word_offset += normalised.count(" ", position, end)
        position = end
        hits.append((word_offset - length, word_offset))
        item_ids.update(matched_ids)
    if not hits:
        return len(words), 0, [], []
    bounds = [word.span() for word in WORD.finditer(text.decode(errors="replace"))]
    merged = merge_spans(hits)
    spans = [
        (start, stop, bounds[start][0], bounds[stop - 1][1]) for start, stop in merged
    ]
    return (
        len(words),
        sum(stop - start for start, stop in merged),
        sorted(item_ids),
        spans,
    )
