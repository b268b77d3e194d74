"""Train a maximum-entropy language model on a full corpus and score documents with it.

Word counts grow with the corpus, so they stay in a distributed table. The hashed weights have a
fixed size and are trained by iterative parameter mixing (McDonald et al., "Distributed Training
Strategies for the Structured Perceptron"): each task runs gradient descent on its own partition,
and Spark averages the weight deltas before the next split of the corpus is read.

Every training word is a leaf of the class tree and has its own ID in token histories. The top of
the tree is broadcast; its leaves are the common words and hashed groups of rare words. The paths
within those groups grow with the corpus, so they are stored in a table joined to the rare tokens.
Both sides of the join are packed into parcels (serialized row batches) and sharded by group.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from fadeline.llm import parcels, tables
from fadeline.llm.batches import (
    get_lengths,
    map_slices,
    offsets,
    concat_ranges,
    sum_segments,
    broadcast_with_class,
    sliced_udf,
    slice_by_size,
)
from fadeline.llm.lexicon import Lexicon, compute_fast_hashes
from fadeline.llm.maxent import (
    BRANCHING_FACTOR,
    CONTEXT_LENGTH,
    Classes,
    MaxEnt,
    TokenBatch,
    build_balanced_tree_paths,
    init_zero_weights,
)
from fadeline.llm.parcels import Parcels

# Additive smoothing pseudocount, applied to every word and to the single unknown word.
SMOOTHING = 0.5

_HISTORY_COLUMNS = [f"back_{distance}" for distance in range(1, CONTEXT_LENGTH + 1)]
_RARE_TOKEN_SCHEMA = pa.schema(
    {"word": "string", "tag": "int64"} | dict.fromkeys(_HISTORY_COLUMNS, "int64")
)
_WORD_COUNT_SCHEMA = pa.schema({"word": "string", "uses": "int64"})
_LEAF_SCHEMA = pa.schema(
    [*_WORD_COUNT_SCHEMA, ("way", "binary"), ("group", "int64"), ("place", "int64")]
)
_RARE_SCORE_SCHEMA = pa.schema(
    {"row": "int64", "n_found": "int64", "log_found": "f8", "rare_gain": "f8"}
)
_TRAINING_EXAMPLE_SCHEMA = ", ".join(
    [
        "way binary",
        *(f"{name} long" for name in ("group", "place", *_HISTORY_COLUMNS, "lot")),
    ]
)
_TREE_PATH_COLUMNS = ["way", "group", "place"]
_STEP_BYTES = 4 * BRANCHING_FACTOR
_PARTIAL_SCORE_SCHEMA = (
    "struct<n_tokens:long, n_known:long, log_counts:double, gain:double,"
    f" rare:array<struct<{parcels.COLUMNS}>>>"
)
_WEIGHT_DELTA_SCHEMA = "block int, tokens long, change array<float>"
_WEIGHTS_PER_BLOCK = 2048
_TOKENS_PER_TASK = 100_000_000
_SLICE_BYTES = 6 << 20
_RARE_TOKENS_PER_BATCH = 1 << 13
_LEAVES_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class Predictor:
    """The broadcast part of a model: the common words in descending count order, and the weights.

    The targets of `maxent` are the common words, the non-empty rare-word groups, and the unknown
    word. `group_targets` maps each group to its target ID; its last entry is for the unknown word.
    `rare_weights` are used to predict a word within its group.
    """

    lexicon: Lexicon
    counts: np.ndarray
    group_targets: np.ndarray
    maxent: MaxEnt
    rare_weights: np.ndarray

    @property
    def words(self) -> pa.Array:
        """The common words."""
        return self.lexicon.words

    def tokens(self, words: pa.ListArray) -> TokenBatch:
        """Encode words as word IDs and target IDs. A rare word's target is its group.

        A common word's ID is its rank. Any other word's ID is a hash larger than every rank.
        """
        targets = self.lexicon.ranks(words.flatten())
        word_ids = targets.copy()
        rare_indices = np.flatnonzero(targets < 0)
        word_ids[rare_indices] = _hash_words(words.flatten().take(rare_indices))
        targets[rare_indices] = self.group_targets[self._groups(word_ids[rare_indices])]
        return TokenBatch(word_ids, targets, get_lengths(words))

    def rare_parcels(
        self, words: pa.ListArray, tokens: TokenBatch, tags: np.ndarray, n_shards: int
    ) -> list[pa.Array]:
        """Pack the rare tokens into parcels, each with its history and its entry in `tags`."""
        rare_indices = np.flatnonzero(tokens.words >= len(self.words))
        columns = [
            words.flatten().take(rare_indices),
            tags[rare_indices],
            *tokens.histories_at(rare_indices),
        ]
        return parcels.pack(
            columns,
            _RARE_TOKEN_SCHEMA,
            self._groups(tokens.words[rare_indices]) % n_shards,
        )

    def lessons(self, batch: pa.RecordBatch) -> Iterator[tuple]:
        """Yield (classes, targets, histories) training examples for the top of the tree."""
        for chunk in slice_by_size(get_lengths(batch["text"]), _SLICE_BYTES):
            tokens = self.tokens(tokenize(batch["text"][chunk]))
            yield self.maxent.classes, tokens.targets, tokens.histories()

    def score_common(
        self, texts: pa.Array, row_ids: pa.Array, n_shards: int
    ) -> pa.StructArray:
        """Compute the partial scores that do not require a rare-word lookup.

        The first output row holds the packed rare tokens of all texts, tagged with `row_ids`.
        """
        words = tokenize(texts)
        tokens = self.tokens(words)
        packed_rare = self.rare_parcels(
            words, tokens, row_ids.to_numpy().repeat(tokens.sizes), n_shards
        )
        packed_rare = pa.StructArray.from_arrays(packed_rare, parcels.SCHEMA.names)
        histories = tokens.histories()
        is_rare = tokens.words >= len(self.words)
        n_rare = sum_segments(is_rare, tokens.sizes).astype(np.int64)
        common_ids = tokens.words[~is_rare]
        n_common = tokens.sizes - n_rare
        gains = self.maxent.token_gains(
            common_ids, histories.compress(~is_rare, axis=1)
        )
        fields = {
            "n_tokens": tokens.sizes,
            "n_known": n_common,
            "log_counts": sum_segments(
                np.log10(self.counts + SMOOTHING)[common_ids], n_common
            ),
            "gain": sum_segments(gains, n_common),
            "rare": pa.ListArray.from_arrays(
                [0] + [len(packed_rare)] * len(texts), packed_rare
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def score_rare(
        self,
        paths: pa.Array,
        groups: pa.Array,
        positions: pa.Array,
        *history_columns: pa.Array,
    ) -> np.ndarray:
        """Return each rare token's log10 gain. Tokens without a leaf score as the unknown word."""
        histories = np.array([column.to_numpy() for column in history_columns])
        targets = self.group_targets[groups.fill_null(-1).to_numpy()]
        rare_model = MaxEnt(
            _unpack_rare_classes(paths, groups, positions), self.rare_weights
        )
        group_gains = self.maxent.token_gains(targets, histories)
        return group_gains + rare_model.token_gains(np.arange(len(paths)), histories)

    def _groups(self, hashes: np.ndarray) -> np.ndarray:
        return hashes % (len(self.group_targets) - 1)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: word counts (`word`, `uses`), corpus totals, and the `Predictor`.

    `packed_leaves` stores `leaves` in `n_shards` shards. The shard count grows with the
    vocabulary, which keeps the shard size bounded.
    """

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    predictor: Predictor
    packed_leaves: Parcels
    n_shards: int

    @property
    def leaves(self) -> DataFrame:
        """Each rare word's count, `group`, position in the group (`place`) and path (`way`)."""
        return self.packed_leaves.rows()


def tokenize(texts: pa.Array) -> pa.ListArray:
    """Lowercase A-Z, split on ASCII whitespace, and append an empty end-of-text token."""
    trimmed = pc.ascii_trim_whitespace(
        pc.ascii_lower(texts.cast(pa.string()).fill_null(""))
    )
    separator = pc.if_else(pc.equal(trimmed, ""), "", " ")
    return pc.ascii_split_whitespace(
        pc.binary_join_element_wise(trimmed, "", separator)
    )


def fit_language_model(
    docs: DataFrame,
    *,
    hash_bits: int = 18,
    shortlist: int | None = None,
    rare_groups: int = 1 << 16,
    n_rounds: int = 2,
    broadcast_bytes: int = 6 << 20,
    text_col: str = "text",
) -> LanguageModel:
    """Count all tokens in the corpus and train the model for one epoch.

    Both weight tables have `2 ** hash_bits` rows and are averaged `n_rounds` times. The most
    frequent words that fit in `broadcast_bytes` are broadcast, up to `shortlist` words if given;
    the rest are hashed into `rare_groups` groups and joined. In both cases, every word stays
    distinct as a target and in histories. Null text is treated as empty, and duplicate rows are
    counted each time. If `docs` is empty, every token is the unknown word and has probability 1.
    """
    spark = docs.sparkSession
    texts = docs.select(col(text_col).cast("string").alias("text"))
    partial_counts = map_slices(
        texts, _count_words, parcels.COLUMNS, "text", _SLICE_BYTES
    )
    counts = tables.store(Parcels(partial_counts, _WORD_COUNT_SCHEMA).totals())
    n_tokens, n_distinct = counts.agg(
        coalesce(F.sum("uses"), lit(0)), count("*")
    ).first()

    common = tables.select_hot_keys(counts, broadcast_bytes).toArrow()
    common = common.sort_by([("uses", "descending"), ("word", "ascending")])[:shortlist]
    words = common["word"].combine_chunks()
    common_counts = common["uses"].to_numpy()
    rare_counts = counts.join(
        broadcast(spark.createDataFrame(common.select(["word"]))), "word", "anti"
    )
    n_shards = max(parcels.SHARDS, math.ceil(n_distinct / parcels.ROWS_PER_GROUP))
    leaves = Parcels(
        tables.store(_build_rare_leaves(rare_counts, rare_groups, n_shards)),
        _LEAF_SCHEMA,
    )
    group_totals = (
        leaves.rows().groupBy("group").agg(F.sum(col("uses") + SMOOTHING).alias("mass"))
    )
    groups, group_counts = (
        column.to_numpy() for column in group_totals.toArrow().sort_by("group").columns
    )
    classes = Classes.from_frequencies(
        np.concatenate([common_counts + SMOOTHING, group_counts, [SMOOTHING]])
    )
    group_targets = np.full(rare_groups + 1, len(words) + len(groups))
    group_targets[groups] = len(words) + np.arange(len(groups))
    weights = init_zero_weights(1 << hash_bits)
    rare_weights = init_zero_weights(1 << hash_bits)

    # Each broadcast writes a file on every node, so send words and classes once, without weights.
    untrained = MaxEnt(classes, init_zero_weights(0))
    base_predictor = Predictor(
        Lexicon(words), common_counts, group_targets, untrained, init_zero_weights(0)
    )
    predictor_bc = broadcast_with_class(spark, base_predictor)
    rows_per_round = np.bincount(groups % n_shards, group_counts, n_shards) / n_rounds
    shard_sizes = pa.table(
        {
            "shard": np.flatnonzero(rows_per_round),
            "n_rows": rows_per_round[rows_per_round > 0],
        }
    )
    n_tasks = max(
        spark.sparkContext.defaultParallelism, n_tokens // n_rounds // _TOKENS_PER_TASK
    )
    for round_index in range(n_rounds):
        round_texts = texts.where(pmod(xxhash64("text"), lit(n_rounds)) == round_index)
        weights += _train_and_average_deltas(
            round_texts.coalesce(n_tasks),
            weights,
            lambda batch: predictor_bc.value.lessons(batch),
        )
        if len(groups):
            tokens = _extract_rare_tokens(round_texts, predictor_bc, n_shards)
            joined = tokens.look_up(
                leaves, "word", shard_sizes, _join_tree_paths, _TRAINING_EXAMPLE_SCHEMA
            )
            # The join clusters tokens by word, but gradient descent needs them in random order.
            shuffled = joined.withColumn("lot", F.hash("lot")).repartition("lot")
            shuffled = shuffled.sortWithinPartitions("lot").coalesce(n_tasks)
            rare_weights += _train_and_average_deltas(
                shuffled, rare_weights, _iter_rare_examples
            )
    predictor_bc.destroy()
    predictor = replace(
        base_predictor, maxent=MaxEnt(classes, weights), rare_weights=rare_weights
    )
    return LanguageModel(counts, n_tokens, n_distinct, predictor, leaves, n_shards)


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ID, `n_tokens`, `n_known`, `base_score`, `score` and `perplexity`.

    `score` is the model's log10 probability of the text, including the end-of-text token.
    `base_score` is the same under the smoothed unigram model. Null or empty text consists of only
    the end-of-text token. Rows are scored independently, even if they share an ID.
    """
    predictor_bc = broadcast_with_class(docs.sparkSession, model.predictor)
    n_shards = model.n_shards

    def score_common(texts: pa.Array, row_ids: pa.Array) -> pa.StructArray:
        return predictor_bc.value.score_common(texts, row_ids, n_shards)

    def score_rare(tokens: pa.RecordBatch, leaves: pa.RecordBatch) -> list[pa.Array]:
        columns = [
            *leaves.select(_TREE_PATH_COLUMNS).columns,
            *tokens.select(_HISTORY_COLUMNS).columns,
        ]
        gains = [
            predictor_bc.value.score_rare(
                *(column.slice(start, _RARE_TOKENS_PER_BATCH) for column in columns)
            )
            for start in range(0, len(tokens), _RARE_TOKENS_PER_BATCH)
        ]
        row_ids = tokens["tag"].to_numpy()
        counts = leaves["uses"].fill_null(0).to_numpy()
        log_ratio_to_unknown = np.log10((counts + SMOOTHING) / SMOOTHING)
        score_columns = [
            row_ids,
            np.sign(counts),
            log_ratio_to_unknown,
            np.concatenate(gains),
        ]
        return parcels.pack(
            score_columns,
            _RARE_SCORE_SCHEMA,
            pd.util.hash_array(row_ids).view(np.int64) % parcels.SHARDS,
        )

    # The generated row IDs are stable once they are materialized.
    indexed_docs = docs.select(
        monotonically_increasing_id().alias("row"),
        col(id_col).alias("id"),
        col(text_col).cast("string").alias("text"),
    )
    score_udf = sliced_udf(score_common, _PARTIAL_SCORE_SCHEMA, _SLICE_BYTES)
    scored = indexed_docs.withColumn("s", score_udf("text", "row"))
    partial_scores = tables.store(scored.select("row", "id", "s.*"))

    rare_tokens = Parcels(partial_scores.select(inline("rare")), _RARE_TOKEN_SCHEMA)
    shard_sizes = tables.collect_as_arrow(rare_tokens.loads())
    token_scores = rare_tokens.look_up(
        model.packed_leaves, "word", shard_sizes, score_rare, parcels.COLUMNS
    )
    rare_scores = Parcels(token_scores, _RARE_SCORE_SCHEMA).totals()

    base_score = (
        col("log_counts")
        + (col("n_tokens") - col("n_known")) * math.log10(SMOOTHING)
        + coalesce("log_found", lit(0.0))
        - col("n_tokens")
        * math.log10(_compute_smoothed_total(model.n_tokens, model.n_distinct))
    )
    total_score = base_score + col("gain") + coalesce("rare_gain", lit(0.0))
    return partial_scores.join(rare_scores, "row", "left").select(
        col("id").alias(id_col),
        "n_tokens",
        (col("n_known") + coalesce("n_found", lit(0))).alias("n_known"),
        base_score.alias("base_score"),
        total_score.alias("score"),
        F.pow(10.0, -total_score / col("n_tokens")).alias("perplexity"),
    )


def _compute_smoothed_total(n_tokens: int, n_distinct: int) -> float:
    """Return the sum of all smoothed counts."""
    return n_tokens + SMOOTHING * (n_distinct + 1)


def _count_words(batch: pa.RecordBatch) -> list[pa.Array]:
    words, counts = tokenize(batch["text"]).flatten().value_counts().flatten()
    return parcels.pack(
        [words, counts],
        _WORD_COUNT_SCHEMA,
        compute_fast_hashes(words) * parcels.SHARDS >> 32,
    )


def _hash_words(words: pa.Array) -> np.ndarray:
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return (pd.util.hash_array(word_bytes, categorize=False) >> 2).astype(np.int64) + (
        1 << 32
    )


def _build_rare_leaves(counts: DataFrame, n_groups: int, n_shards: int) -> DataFrame:
    """Hash the words in `counts` into groups and pack each with its path in the group's tree."""

    def build_leaves(batch: pa.RecordBatch) -> list:
        sizes, (word_counts, words) = (
            get_lengths(batch["words"]),
            batch["words"].flatten().flatten(),
        )
        depths, child_freqs = build_balanced_tree_paths(
            word_counts.to_numpy() + SMOOTHING, sizes
        )
        buffers = [
            None,
            pa.py_buffer(offsets(depths * _STEP_BYTES)),
            pa.py_buffer(child_freqs.ravel()),
        ]
        paths = pa.Array.from_buffers(pa.large_binary(), len(words), buffers).cast(
            pa.binary()
        )
        groups = np.repeat(batch["group"].to_numpy(), sizes)
        leaves = [words, word_counts, paths, groups, concat_ranges(0, sizes)]
        return parcels.pack(leaves, _LEAF_SCHEMA, groups % n_shards)

    group_udf = sliced_udf(lambda words: _hash_words(words) % n_groups, "long")
    grouped = (
        counts.withColumn("group", group_udf("word"))
        .repartition("group")
        .groupBy("group")
        .agg(sort_array(collect_list(struct("uses", "word")), asc=False).alias("words"))
    )
    return map_slices(
        grouped, build_leaves, parcels.COLUMNS, "words", _LEAVES_PER_BATCH
    )


def _extract_rare_tokens(
    texts: DataFrame, predictor_bc: Broadcast, n_shards: int
) -> Parcels:
    """Return the rare tokens, each tagged with a shuffle key: its text's hash plus its position."""

    def pack_rare_tokens(batch: pa.RecordBatch) -> list:
        words = tokenize(batch["text"])
        tokens = predictor_bc.value.tokens(words)
        shuffle_keys = concat_ranges(batch["seed"].to_numpy(), tokens.sizes)
        return predictor_bc.value.rare_parcels(words, tokens, shuffle_keys, n_shards)

    seeded = texts.withColumn("seed", F.hash("text"))
    return Parcels(
        map_slices(seeded, pack_rare_tokens, parcels.COLUMNS, "text", _SLICE_BYTES),
        _RARE_TOKEN_SCHEMA,
    )


def _join_tree_paths(tokens: pa.RecordBatch, leaves: pa.RecordBatch) -> list[pa.Array]:
    """Combine tokens and their matched leaves into the columns of `_TRAINING_EXAMPLE_SCHEMA`."""
    return [
        *leaves.select(_TREE_PATH_COLUMNS).columns,
        *tokens.select([*_HISTORY_COLUMNS, "tag"]).columns,
    ]


def _unpack_rare_classes(
    paths: pa.Array, groups: pa.Array, positions: pa.Array
) -> Classes:
    """Decode the tokens' `_TREE_PATH_COLUMNS` into `Classes`, treating null paths as empty."""
    path_list = pa.ListArray.from_arrays(
        [0, len(paths)], paths.cast(pa.binary()).fill_null(b"")
    )
    child_freqs = np.frombuffer(pc.binary_join(path_list, b"")[0].as_py(), np.float32)
    groups, positions = (
        column.fill_null(0).to_numpy() for column in (groups, positions)
    )
    depths = get_lengths(paths) // _STEP_BYTES
    return Classes.within_groups(
        groups, positions, depths, child_freqs.reshape(-1, BRANCHING_FACTOR)
    )


def _iter_rare_examples(batch: pa.RecordBatch) -> Iterator[tuple]:
    histories = np.array([batch[name].to_numpy() for name in _HISTORY_COLUMNS])
    yield _unpack_rare_classes(
        *(batch[name] for name in _TREE_PATH_COLUMNS)
    ), np.arange(len(batch)), histories


def _train_and_average_deltas(
    df: DataFrame, weights: np.ndarray, iter_examples: Callable
) -> np.ndarray:
    """Train a copy of the weights per partition and average the deltas, weighted by token count.

    `iter_examples` yields (classes, targets, histories) tuples from a record batch of `df`.
    """
    weights_bc = broadcast_with_class(df.sparkSession, weights if weights.any() else 0)
    shape = weights.shape
    block_size = min(_WEIGHTS_PER_BLOCK, math.prod(shape))

    def to_record_batch(blocks, tokens, deltas: np.ndarray) -> pa.RecordBatch:
        delta_lists = pa.ListArray.from_arrays(
            np.arange(len(deltas) + 1) * block_size, deltas.ravel()
        )
        columns = [
            pa.array(blocks, pa.int32()),
            np.full(len(deltas), tokens),
            delta_lists,
        ]
        return pa.record_batch(columns, ["block", "tokens", "change"])

    def train_partition(batches):
        # An unpickled array has its own dtype instance, which makes `np.add.at` 7x slower.
        initial_weights = weights_bc.value
        local_weights = init_zero_weights(shape[1])
        local_weights[:] = initial_weights
        update_counts = np.zeros(shape[1], np.uint32)
        n_tokens = 0
        for batch in batches:
            for classes, targets, histories in iter_examples(batch):
                MaxEnt(classes, local_weights).learn(targets, histories, update_counts)
                n_tokens += len(targets)
        if n_tokens:
            deltas = ((local_weights - initial_weights) * n_tokens).reshape(
                -1, block_size
            )
            yield to_record_batch(range(len(deltas)), n_tokens, deltas)

    def average_deltas(batches):
        sums, token_counts = {}, {}
        for batch in batches:
            deltas = batch["change"].flatten().to_numpy().reshape(-1, block_size)
            for block, n_tokens, delta in zip(
                batch["block"].tolist(), batch["tokens"].tolist(), deltas
            ):
                sums[block] = sums.get(block, 0) + delta.astype(np.float64)
                token_counts[block] = token_counts.get(block, 0) + n_tokens
        if sums:
            means = np.array(
                [sums[block] / token_counts[block] for block in sums], np.float32
            )
            yield to_record_batch(sums, list(token_counts.values()), means)

    deltas = (
        df.mapInArrow(train_partition, _WEIGHT_DELTA_SCHEMA)
        .repartition("block")
        .mapInArrow(average_deltas, _WEIGHT_DELTA_SCHEMA)
    )
    means = (
        tables.collect_as_arrow(deltas)
        .sort_by("block")["change"]
        .combine_chunks()
        .flatten()
        .to_numpy()
    )
    weights_bc.destroy()
    return means.reshape(shape) if len(means) else np.zeros(shape, np.float32)
