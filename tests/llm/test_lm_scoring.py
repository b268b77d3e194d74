import math
import random
from collections import Counter
from contextlib import suppress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from fadeline.llm import tables
from fadeline.llm.lm_scoring import fit_language_model, score_documents
from fadeline.llm.maxent import BRANCHING_FACTOR, Classes, MaxEnt, TokenBatch
from tests.llm.support import (
    simulate_large_input,
    create_documents_df,
    generate_random_text,
    with_conflicting_columns,
)


def tokens_of(text):
    return [*(text or "").encode().lower().split(), None]


def reference_unigram_scores(training_texts, texts):
    """Yield the token count, in-vocabulary token count and smoothed unigram score of each text."""
    counts = Counter(token for text in training_texts for token in tokens_of(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for tokens in map(tokens_of, texts):
        score = sum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
        )
        yield len(tokens), sum(token in counts for token in tokens), score


def get_scratch_file_sizes(spark):
    """Return the size in bytes of each of the session's current shuffle and broadcast files."""
    sc, sizes = spark.sparkContext, {}
    block_dirs = sc._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    for directory in (*block_dirs, sc._temp_dir):
        for path in filter(Path.is_file, Path(directory).rglob("*")):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
    return sizes


@pytest.mark.parametrize("n_targets", [1, 2, 8, 9, 300])
def test_next_token_probabilities_sum_to_one(n_targets):
    frequencies = 1 / np.arange(1, n_targets + 1)
    weights = (
        np.random.default_rng(0).normal(size=(BRANCHING_FACTOR, 64)).astype(np.float32)
    )
    model = MaxEnt(Classes.from_frequencies(frequencies), weights)

    def compute_gain(*token_ids):
        return model.log10_gains(
            TokenBatch(
                np.array(token_ids), np.array(token_ids), np.array([len(token_ids)])
            )
        )

    gains = np.concatenate(
        [compute_gain(0, 0, target) - compute_gain(0, 0) for target in range(n_targets)]
    )
    assert (10**gains * frequencies).sum() == pytest.approx(frequencies.sum(), rel=1e-4)


def test_weight_vectors_are_contiguous_and_batching_preserves_gains():
    rng = np.random.default_rng(1)
    weights = rng.normal(size=(BRANCHING_FACTOR, 64)).astype(np.float32)
    model = MaxEnt(Classes.from_frequencies(1 / np.arange(1, 301)), weights)
    assert model.weights[:, 5].flags.contiguous and np.array_equal(
        model.weights, weights
    )

    targets = rng.integers(300, size=5000)
    histories = rng.integers(300, size=(3, 5000))
    unbatched_gains = [
        model.token_gains(targets[[n]], histories[:, [n]])[0] for n in range(0, 5000, 7)
    ]
    np.testing.assert_allclose(
        model.token_gains(targets, histories)[::7], unbatched_gains, atol=1e-5
    )


def test_skip_gram_feature_learns_non_adjacent_dependencies(spark):
    rng = random.Random(11)

    def generate_text(shift):
        keys = (rng.randrange(12) for _ in range(40))
        return " ".join(
            f"open{k} {generate_random_text(rng, 1, 2000)} close{(k + shift) % 12}"
            for k in keys
        )

    model = fit_language_model(
        create_documents_df(spark, [(n, generate_text(0)) for n in range(6000)])
    )
    holdout_df = create_documents_df(
        spark, [(0, generate_text(0)), (1, generate_text(5))]
    )
    matched, mismatched = score_documents(holdout_df, model).orderBy("doc_id").collect()
    assert matched.score > matched.base_score + 40
    assert (
        matched.score - matched.base_score
        > mismatched.score - mismatched.base_score + 20
    )


@pytest.mark.parametrize(
    "options", [{}, {"broadcast_bytes": 0}, {"broadcast_bytes": 0, "rare_groups": 1}]
)
def test_distinguishes_rare_words_in_targets_and_histories(spark, options):
    rng = random.Random(13)
    words = [f"w{n}" for n in range(17_000)]
    phrases = [f"open{k} close{k}" for k in range(4)]
    texts = [words, *(rng.sample(words + phrases, len(words) + 4) for _ in range(60))]
    model = fit_language_model(
        create_documents_df(spark, list(enumerate(map(" ".join, texts)))), **options
    )
    pairs = [f"open{k} close{j}" for k in range(4) for j in range(4)]
    scored = score_documents(
        create_documents_df(spark, list(enumerate(pairs))), model
    ).orderBy("doc_id")
    gains = np.reshape([row.score - row.base_score for row in scored.collect()], (4, 4))
    assert list(gains.argmax(axis=1)) == list(gains.argmax(axis=0)) == [0, 1, 2, 3]


@pytest.mark.parametrize("rare_groups", [3, 400])
def test_common_rare_and_unknown_word_probabilities_sum_to_one(spark, rare_groups):
    rng = random.Random(14)
    docs = create_documents_df(
        spark, [(n, generate_random_text(rng, 100, 5 * n + 1)) for n in range(100)]
    )
    model = fit_language_model(docs, hash_bits=8, shortlist=20, rare_groups=rare_groups)
    predictor = model.predictor
    leaves = model.leaves.toArrow()
    assert len(predictor.words) + len(leaves) == model.n_distinct

    history = np.array([[3], [1], [2]])
    path_columns = [
        pa.array([*column.to_pylist(), None], column.type)
        for column in leaves.select(["way", "group", "place"]).columns
    ]
    gains = np.append(
        predictor.maxent.token_gains(np.arange(20), history.repeat(20, axis=1)),
        predictor.score_rare(
            *path_columns, *map(pa.array, history.repeat(len(leaves) + 1, axis=1))
        ),
    )
    smoothed_counts = np.concatenate([predictor.counts, leaves["uses"], [0]]) + 0.5
    assert predictor.rare_weights.any()
    assert (10**gains * smoothed_counts).sum() == pytest.approx(
        smoothed_counts.sum(), rel=1e-5
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 2000])
def test_counts_are_exact_on_edge_cases_across_broadcast_thresholds(
    spark, broadcast_bytes
):
    rng = random.Random(12)
    edge_cases = [None, "", " \n", " É é\x0bA a\x1c</s>\xa0 ", "again " * 50_000]
    training_texts = [
        *edge_cases,
        *edge_cases,
        *(generate_random_text(rng, 100, 20 * n + 1) for n in range(60)),
    ]
    texts = [
        *edge_cases,
        *(generate_random_text(rng, 150, 3000) for _ in range(20)),
        "unseen " * 5000,
    ]
    with simulate_large_input(spark):
        training_df = with_conflicting_columns(
            create_documents_df(spark, [(None, text) for text in training_texts])
        )
        model = fit_language_model(
            training_df, hash_bits=12, shortlist=30, broadcast_bytes=broadcast_bytes
        )
        rows = [(n % 3 or None, text) for n, text in enumerate(texts)]
        scored = score_documents(
            with_conflicting_columns(create_documents_df(spark, rows)), model
        ).collect()
    actual = sorted((row.n_tokens, row.n_known, row.base_score) for row in scored)
    np.testing.assert_allclose(
        actual, sorted(reference_unigram_scores(training_texts, texts)), rtol=1e-9
    )
    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(-math.inf < row.score < 0 for row in scored)


def test_histories_do_not_cross_document_boundaries():
    token_ids = np.arange(7)
    batch = TokenBatch(token_ids, token_ids, np.array([1, 4, 2]))
    expected = np.array(
        [[0, 0, 2, 3, 4, 0, 6], [0, 0, 0, 2, 3, 0, 0], [0, 0, 0, 0, 2, 0, 0]]
    )
    assert np.array_equal(batch.histories(), expected)
    assert np.array_equal(
        batch.histories_at(np.array([0, 4, 5, 6])), expected[:, [0, 4, 5, 6]]
    )


def test_scoring_does_not_materialize_a_row_per_rare_word(spark, monkeypatch):
    texts = [" ".join(f"w{n}x{k}" for k in range(2000)) for n in range(10)]
    model = fit_language_model(
        create_documents_df(spark, [(0, texts[0])]), hash_bits=8, shortlist=5
    )
    stored_row_counts = []

    def store_and_count(df, original_store=tables.store):
        stored_row_counts.append((df := original_store(df)).count())
        return df

    monkeypatch.setattr(tables, "store", store_and_count)
    scored = score_documents(
        create_documents_df(spark, list(enumerate(texts))), model
    ).orderBy("doc_id")
    actual = [(row.n_tokens, row.n_known, row.base_score) for row in scored.collect()]
    np.testing.assert_allclose(
        actual, list(reference_unigram_scores(texts[:1], texts)), rtol=1e-9
    )
    assert stored_row_counts == [len(texts)]


def test_training_cleans_up_shuffle_and_broadcast_files(spark):
    rng = random.Random(15)
    sizes_before = get_scratch_file_sizes(spark)
    docs = create_documents_df(
        spark, [(n, generate_random_text(rng, 1000)) for n in range(100)]
    )
    predictor = fit_language_model(docs, shortlist=100, rare_groups=50).predictor
    new_file_sizes = [
        size
        for path, size in get_scratch_file_sizes(spark).items()
        if path not in sizes_before
    ]
    assert predictor.maxent.weights.any() and predictor.rare_weights.any()
    assert sum(new_file_sizes) < 100_000


def test_empty_tables(spark):
    model = fit_language_model(create_documents_df(spark, []))
    row = score_documents(create_documents_df(spark, [(1, "a b")]), model).first()
    assert (row.n_tokens, row.n_known, row.score) == (3, 0, pytest.approx(0))
    assert score_documents(create_documents_df(spark, []), model).collect() == []
