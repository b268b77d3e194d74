"""Byte-level BPE encoding via a table of distinct words, and decoding via a token lookup table.

Tasks split the texts into words, Spark counts them, and each distinct word is encoded once. Word
frequencies are so skewed that a plain join back would put 5% of the corpus under one join key. So
the most frequent words, up to a size limit, are broadcast, and only the few occurrences of the
remaining words use a shuffle join. Token ids from both joins are then merged by position.
The word table and each document's rare-word ids are bucketed by grouping key to avoid reshuffling.

Both broadcast joins run on Arrow arrays, which avoids creating a Spark row per token.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, struct

from fadeline.llm import tables
from fadeline.llm.batches import (
    as_bytes,
    get_lengths,
    map_slices,
    offsets,
    broadcast_with_class,
    sliced_udf,
    slice_by_size,
)
from fadeline.llm.bpe_vocabulary import Vocabulary
from fadeline.llm.tables import DOCUMENT_KEY

_IDS = "array<int>"
_OCCURRENCE_SCHEMA = "doc long, version long, position int, word string"
_TEXT_SLICE_SIZE = 4 << 20
_TOKEN_SLICE_SIZE = 1 << 18


def build_word_table(
    docs: DataFrame, vocabulary: Vocabulary, *, text_col: str = "text"
) -> DataFrame:
    """Return each distinct `word` in the texts with its frequency (`uses`) and token `ids`."""
    vocab_bc = broadcast_with_class(docs.sparkSession, vocabulary)
    partial_counts = map_slices(
        docs.select(col(text_col).cast("string").alias("text")),
        lambda batch: vocab_bc.value.split(batch["text"])
        .flatten()
        .value_counts()
        .flatten(),
        "word string, uses long",
        "text",
        _TEXT_SLICE_SIZE,
    )
    word_counts = partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))
    encode_udf = sliced_udf(lambda words: vocab_bc.value.encode_words(words), _IDS)
    return word_counts.withColumn("ids", encode_udf("word"))


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    round_trip: bool = False,
    broadcast_bytes: int = 24 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode each text into `token_ids`, without truncation, padding or extra special tokens.

    With `round_trip`, the same task also adds the output of `decode`. A null or empty text has no
    tokens. Special tokens in the text map to their ids. Each row is encoded from its own text,
    even if its id is null or duplicated. `broadcast_bytes` limits how much of the word table is
    broadcast and does not affect the result.
    """
    key = tables.document_key(id_col, text_col)
    text = col(text_col).cast("string")
    texts = docs.select(*key, text.alias("text"))
    word_table = tables.store(build_word_table(texts, vocabulary), grouped_by=["word"])
    frequent_words = tables.select_hot_keys(word_table, broadcast_bytes).toArrow()
    encoder_bc = broadcast_with_class(
        docs.sparkSession, _Encoder(vocabulary, frequent_words)
    )

    occurrences = map_slices(
        texts,
        lambda batch: encoder_bc.value.rare_words(batch),
        _OCCURRENCE_SCHEMA,
        "text",
        _TEXT_SLICE_SIZE,
    )
    rare_words = tables.store(
        occurrences.join(word_table, "word")
        .repartition(*DOCUMENT_KEY)
        .groupBy(DOCUMENT_KEY)
        .agg(collect_set(struct("position", "ids")).alias("words")),
        grouped_by=DOCUMENT_KEY,
    )

    fields = {"token_ids": _IDS} | ({"decoded": "string"} if round_trip else {})
    schema = ", ".join(map(" ".join, fields.items()))
    compress_udf = sliced_udf(
        lambda batch: encoder_bc.value.outline(batch), "binary", _TEXT_SLICE_SIZE
    )
    expand_udf = sliced_udf(
        lambda *arrays: encoder_bc.value.complete(*arrays, round_trip), schema
    )
    temp_name = tables.unique_column_name(docs, "draft")
    temp_col = col(temp_name)

    def build_output_columns(matched: Column) -> dict[str, Column]:
        encoded = expand_udf(temp_col["outline"], matched["words"])
        return {field: encoded[field] for field in fields}

    staged = docs.withColumn(
        temp_name, struct(*key, compress_udf(text).alias("outline"))
    )
    join_key = [temp_col[k] for k in DOCUMENT_KEY]
    return tables.join_document_results(
        staged, rare_words, join_key, build_output_columns, bucketed=True
    ).drop(temp_name)


def decode(
    df: DataFrame, vocabulary: Vocabulary, *, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids, including special tokens, into a `decoded` column without a shuffle.

    A null or empty list decodes to the empty string. Null and unknown ids are skipped, and invalid
    UTF-8 bytes are replaced with U+FFFD.
    """
    vocab_bc = broadcast_with_class(df.sparkSession, vocabulary)
    decode_udf = sliced_udf(
        lambda ids: vocab_bc.value.decode(ids), "string", _TOKEN_SLICE_SIZE
    )
    return df.withColumn("decoded", decode_udf(col(ids_col).cast(_IDS)))


class _Encoder:
    """Holds the vocabulary and the broadcast part of the word table, most frequent word first."""

    def __init__(self, vocabulary: Vocabulary, frequent: pa.Table):
        frequent = frequent.sort_by([("uses", "descending")])
        self.vocabulary = vocabulary
        self.words = frequent["word"].combine_chunks()
        self.ids = frequent["ids"].combine_chunks()

    def rare_words(self, docs: pa.RecordBatch) -> list:
        """Return the document key, position and word of occurrences not in the broadcast table."""
        words = self.vocabulary.split(docs["text"])
        rare_indices = np.flatnonzero(self._ranks(words) < 0)
        starts = words.offsets.to_numpy()
        doc_indices = np.searchsorted(starts, rare_indices, "right") - 1
        keys = docs.select(DOCUMENT_KEY).take(doc_indices).columns
        return [
            *keys,
            rare_indices - starts[doc_indices],
            words.flatten().take(rare_indices),
        ]

    def outline(self, texts: pa.Array) -> list[bytes]:
        """Encode each text as compressed word ranks, so the text itself need not be shuffled.

        Most ranks are small, so they compress well once their bytes are grouped by significance.
        """
        words = self.vocabulary.split(texts)
        compressor = zstandard.ZstdCompressor(level=1)
        rank_bytes = self._ranks(words).view(np.uint8).reshape(-1, 4)
        chunks = np.split(rank_bytes, words.offsets.to_numpy()[1:-1])
        return [compressor.compress(chunk.T.tobytes()) for chunk in chunks]

    def complete(
        self, compressed: pa.Array, rare: pa.ListArray, round_trip: bool
    ) -> pa.Array:
        """Expand compressed word ranks to token ids, inserting rare-word ids at their positions."""
        frames = as_bytes(compressed)
        decompressor = zstandard.ZstdDecompressor()
        results = []
        n_words = np.array(
            [zstandard.frame_content_size(frame) // 4 for frame in frames]
        )
        for chunk in slice_by_size(n_words, _TOKEN_SLICE_SIZE):
            buffers = [
                np.frombuffer(decompressor.decompress(f), np.uint8)
                for f in frames[chunk]
            ]
            ranks = (
                np.hstack([buf.reshape(4, -1) for buf in buffers])
                .T.flatten()
                .view(np.int32)
            )
            columns = {
                "token_ids": self._expand(ranks, offsets(n_words[chunk]), rare[chunk])
            }
            if round_trip:
                columns["decoded"] = self.vocabulary.decode(columns["token_ids"])
            results.append(pa.record_batch(columns).to_struct_array())
        return pa.concat_arrays(results)

    def _ranks(self, words: pa.ListArray) -> np.ndarray:
        return (
            pc.index_in(words.flatten(), value_set=self.words).fill_null(-1).to_numpy()
        )

    def _expand(
        self, ranks: np.ndarray, starts: np.ndarray, rare: pa.ListArray
    ) -> pa.ListArray:
        positions, rare_ids = rare.flatten().flatten()
        rare_indices = np.repeat(starts[:-1], get_lengths(rare)) + positions.to_numpy()
        ranks[rare_indices] = len(self.ids) + np.arange(len(rare_indices))
        ids = pa.concat_arrays([self.ids.cast(rare_ids.type), rare_ids]).take(ranks)
        return pa.ListArray.from_arrays(ids.offsets.take(starts), ids.flatten())
