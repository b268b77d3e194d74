import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fadeline.llm.language_id import fit_languages, identify_languages
from fadeline.llm.ppm import ContextTree, encode_ngrams
from tests.llm.support import (
    assert_extra_columns_preserved,
    create_documents_df,
    with_conflicting_columns,
)

TEXT_STRATEGY = st.text("ab\x00é", min_size=1, max_size=30).map(str.encode)
EXAMPLE_SCHEMA = "text string, lang string"


def reference_code_length(training_texts, text, order):
    context_counts = defaultdict(Counter)
    for training_text in training_texts:
        for n, byte in enumerate(training_text):
            for size in range(min(order, n) + 1):
                context_counts[training_text[n - size : n]][byte] += 1
    bits = 0
    for n, byte in enumerate(text):
        excluded = set()
        for size in range(min(order, n), -1, -1):
            if byte_counts := context_counts[text[n - size : n]]:
                total = len(byte_counts) + sum(
                    c for b, c in byte_counts.items() if b not in excluded
                )
                bits -= math.log2(byte_counts.get(byte, len(byte_counts)) / total)
                if byte in byte_counts:
                    break
                excluded |= set(byte_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def build_context_tree(training_texts, order):
    return ContextTree(
        *np.unique(encode_ngrams(training_texts, order), return_counts=True)
    )


@settings(deadline=None)
@given(
    st.lists(TEXT_STRATEGY, min_size=1, max_size=3), TEXT_STRATEGY, st.integers(0, 6)
)
def test_code_lengths_match_reference(training_texts, text, order):
    bits = (
        build_context_tree(training_texts, order)
        .code_lengths(encode_ngrams([text + b"z"], order))
        .sum()
    )
    assert bits == pytest.approx(
        reference_code_length(training_texts, text + b"z", order)
    )


@pytest.mark.parametrize("training", [b"abracadabra", bytes(range(256)) + b"abrab"])
@pytest.mark.parametrize("context", [b"", b"ab", b"zab", b"qq"])
def test_probabilities_sum_to_one(training, context):
    ngrams = np.array(
        [encode_ngrams([context + bytes([byte])], 3)[-1] for byte in range(256)]
    )
    assert np.exp2(
        -build_context_tree([training], 3).code_lengths(ngrams)
    ).sum() == pytest.approx(1)


def test_handles_edge_case_rows(spark):
    examples = [
        ("the cat and the dog", "en"),
        ("der hund und die katze", "de"),
        ("der hund und die katze", "de"),
        ("ξψζ", "tie2"),
        ("ξψζ", "tie1"),
        (None, "fr"),
        ("", "fr"),
        ("sans nom", None),
    ]
    models = fit_languages(
        with_conflicting_columns(spark.createDataFrame(examples, EXAMPLE_SCHEMA)),
        sample_bytes=1,
    )
    rows = [(1, "the dog " * 400_000), (1, "die hunde"), (None, "ξψ")]
    rows += [(2, None), (3, ""), (4, "12 %")]
    result = identify_languages(
        with_conflicting_columns(create_documents_df(spark, rows)), models
    )
    predictions = result.select("lang_pred", "score").collect()
    assert list(models.trees) == ["de", "en", "tie1", "tie2"]
    assert [row.lang_pred for row in predictions] == [
        "en",
        "de",
        "tie1",
        "und",
        "und",
        "und",
    ]
    assert [row.score for row in predictions] == pytest.approx(
        [1, 1, 0.5, 0, 0, 0], abs=1e-3
    )
    assert_extra_columns_preserved(result, replaced=("score",))


def test_scores_unknown_languages_near_zero_but_tolerates_one_foreign_word(
    spark, data_root
):
    training_df = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    sample_doc = training_df.filter("length(text) > 500").first()
    # The last text is synthetic gibberish.
    foreign_texts = [
        "Это предложение написано по-русски.",
        "これは日本語の文章です。" * 9999,
        "xq7Zk pLw9 " * 9,
    ]
    rows = list(enumerate([f"{sample_doc.text} 東京", *foreign_texts]))
    mixed_row, *foreign_rows = identify_languages(
        create_documents_df(spark, rows), fit_languages(training_df)
    ).collect()
    assert (mixed_row.lang_pred, mixed_row.score) == (sample_doc.lang, pytest.approx(1))
    assert all(0 <= row.score < 1e-6 and row.lang_pred != "und" for row in foreign_rows)


def test_empty_tables(spark):
    models = fit_languages(spark.createDataFrame([], EXAMPLE_SCHEMA))
    assert (
        identify_languages(create_documents_df(spark, [(1, "text")]), models)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_languages(create_documents_df(spark, []), models).collect() == []
