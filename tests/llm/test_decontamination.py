import random
import re
from collections import Counter

import pytest

from fadeline.llm.decontamination import find_contamination
from tests.llm.support import (
    assert_extra_columns_preserved,
    create_documents_df,
    get_executed_plan,
    generate_random_text,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_contamination(text, items, window=13):
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        size = min(window, len(item_words))
        ngrams = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        }
        for start in range(len(words) - size + 1 if size else 0):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    sorted_ids = tuple(sorted(map(str, matched_ids - {None})))
    return (
        len(words),
        len(hit_positions),
        sorted_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 2500])
def test_matches_brute_force_with_single_or_multiple_automata(spark, automaton_bytes):
    rng = random.Random(1)
    long_text = generate_random_text(rng, 40)
    short_text = generate_random_text(rng, 20)
    items = [
        (2, long_text),
        (10, long_text),
        (2, short_text),
        (3, "Éa, B"),
        (None, "x x"),
        (4, None),
        (5, "?!"),
    ]
    rows = [
        (
            1,
            f"{generate_random_text(rng, 9)} {long_text.upper().replace(' ', ', ')}\n{short_text}",
        ),
        (2, " ".join(long_text.split()[3:15])),
        (3, " ".join(long_text.split()[3:16]) + " " + generate_random_text(rng, 247)),
        (4, " ".join(long_text.split()[3:16]) + " " + generate_random_text(rng, 248)),
        (5, "éa b ÉA_b xÉa b Éa bx x x x"),
        (5, "éa b ÉA_b xÉa b Éa bx x x x"),
        (5, short_text),
        (None, generate_random_text(rng, 60_000) + " " + short_text),
        (6, None),
        (7, ""),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    result = find_contamination(
        docs, spark.createDataFrame(items, ITEM_SCHEMA), automaton_bytes=automaton_bytes
    )
    actual = Counter(
        (r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids), r.contaminated)
        for r in result.collect()
    )
    assert actual == Counter(
        (doc_id, *reference_contamination(text, items)) for doc_id, text in rows
    )
    assert_extra_columns_preserved(result, replaced=("n_words", "spans"))


def test_spans_index_original_text_without_shuffle(spark):
    items = spark.createDataFrame(
        [("q", "What is it?", "A crème brûlée")],
        "item_id string, question string, answer string",
    )
    text = "😀 ... WHAT -- is\tit? Well: a  Crème, brûlée!"
    docs = create_documents_df(spark, [(1, text)])
    result = find_contamination(docs, items, item_cols=("question", "answer"))
    matched_texts = [text[span.start : span.end] for span in result.first().spans]
    assert matched_texts == ["WHAT -- is\tit", "a  Crème, brûlée"]
    assert "Exchange" not in get_executed_plan(result)


def test_empty_tables(spark):
    items = spark.createDataFrame([(1, "a")], ITEM_SCHEMA)
    empty_items = spark.createDataFrame([], ITEM_SCHEMA)
    assert find_contamination(create_documents_df(spark, []), items).collect() == []
    row = find_contamination(
        create_documents_df(spark, [(1, "a b")]), empty_items
    ).first()
    assert (row.n_words, row.n_hit, row.contaminated) == (2, 0, False)
