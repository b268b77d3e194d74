import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fadeline.llm.substring_dedup import remove_repeated_substrings
from fadeline.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import (
    simulate_large_input,
    assert_extra_columns_preserved,
    create_documents_df,
    generate_random_text,
    with_conflicting_columns,
)

WORDS_STRATEGY = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=12)


def reference_substring_dedup(rows, window):
    words_by_doc = [(text or "").encode().split() for _, text in rows]
    ngrams_by_doc = [
        [tuple(w[n : n + window]) for n in range(len(w) - window + 1)]
        for w in words_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for (doc_id, _), words, ngrams in zip(rows, words_by_doc, ngrams_by_doc):
        removed_indices = {
            n + k
            for n, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(window)
        }
        deduped_text = b" ".join(
            word for n, word in enumerate(words) if n not in removed_indices
        )
        yield doc_id, len(words), len(removed_indices), deduped_text


@given(st.lists(WORDS_STRATEGY, max_size=4), WORDS_STRATEGY)
def test_matching_statistics_return_longest_repeated_suffix_lengths(passages, query):
    def count_occurrences(ngram):
        return sum(
            p[n : n + len(ngram)] == ngram for p in passages for n in range(len(p))
        )

    automaton = SuffixAutomaton(b" ".join(passage) for passage in passages)
    assert list(automaton.matching_statistics(query)) == [
        max(
            (
                stop - start
                for start in range(stop)
                if count_occurrences(query[start:stop]) > 1
            ),
            default=0,
        )
        for stop in range(1, len(query) + 1)
    ]


@pytest.mark.parametrize(
    ("window", "options"),
    [
        (35, {}),
        (
            35,
            {
                "shard_words": 200,
                "crowd": 4,
                "broadcast_bytes": 2000,
                "group_bytes": 500,
            },
        ),
        (6, {"shard_words": 300, "crowd": 8, "broadcast_bytes": 0}),
    ],
)
def test_matches_brute_force_across_partitioning_options(spark, window, options):
    rng = random.Random(4)
    at_threshold, below_threshold, frequent_span, intra_doc_span = (
        generate_random_text(rng, n) for n in (window, window - 1, 60, 50)
    )
    texts = [None, "", " \t\n", "few words", "few words", "la " * 300, "x y z " * 13]
    texts += [
        f"{generate_random_text(rng, 30)}\n{span}\t{generate_random_text(rng, 5)}"
        for span in (at_threshold, below_threshold) * 2
    ]
    texts += [
        f"{generate_random_text(rng, n % 7)} {frequent_span} {generate_random_text(rng, n % 5)}"
        for n in range(50)
    ]
    texts += [
        f"{intra_doc_span} {generate_random_text(rng, 50_000)} {intra_doc_span}",
        intra_doc_span.upper(),
    ]
    texts += [generate_random_text(rng, 200, 4) for _ in range(10)]
    words = generate_random_text(rng, 1500).split()
    for _ in range(12):
        words[rng.randrange(1500)] = generate_random_text(rng, rng.randrange(3))
        texts.append(" ".join(words))
    duplicate_row = (1000, generate_random_text(rng, 40))
    rows = [
        *enumerate(texts),
        duplicate_row,
        duplicate_row,
        (1000, generate_random_text(rng, 50)),
        (None, f"é {frequent_span} ü"),
    ]
    with simulate_large_input(spark):
        docs = with_conflicting_columns(create_documents_df(spark, rows))
        result = remove_repeated_substrings(docs, window, **options)
        actual = Counter(
            (
                r.doc_id,
                r.n_words,
                r.n_removed,
                b" ".join((r.text or "").encode().split()),
            )
            for r in result.collect()
        )
    assert actual == Counter(reference_substring_dedup(rows, window))
    assert_extra_columns_preserved(result, replaced=("n_words", "n_removed", "spans"))


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [
        (1, "Début.\n\na b\nc  fin\tfin"),
        (2, "x a b c"),
        (3, " as\n it was "),
        (4, None),
    ]
    result = (
        remove_repeated_substrings(create_documents_df(spark, rows), 3)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == [
        "Début.\n\nfin\tfin",
        "x ",
        " as\n it was ",
        None,
    ]
    assert [tuple(span) for span in result[0].spans] == [(1, 4)]


def test_empty_table(spark):
    assert remove_repeated_substrings(create_documents_df(spark, [])).collect() == []
