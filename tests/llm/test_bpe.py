import os
import random
import re
from collections import Counter
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from fadeline.llm import bpe, tables
from fadeline.llm.bpe_vocabulary import Vocabulary
from tests.llm.support import (
    simulate_large_input,
    assert_extra_columns_preserved,
    create_documents_df,
    get_executed_plan,
    generate_random_text,
    with_conflicting_columns,
)

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
TOKENIZER_FILE = TOKENIZER_DIR / "byte_bpe_50k.json"

# Synthetic texts covering tokenizer edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "I'm sure they'll've 'S  done\n\n it \t\r\n  ",
    "a<|endoftext|> b  <|endoftext|><|endoftext|>!<|endoftext|",
    "<|endoftext|>",
    "naïve 東京 😀👩‍🔬 ١٢٣ ½ x² e\u0301 \x00\x1c\x1f \x85\xa0\u2003\u180e\u200b\ufeff end\n",
    "\U0001e4d0's \U00031350's \U00011f50's \u0870'll \ua7cb's \U0010ffff's",
    "=" * 3000,
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(TOKENIZER_FILE))


@pytest.mark.parametrize("broadcast_bytes", [0, 3000])
def test_encode_matches_reference_tokenizer_for_any_broadcast_limit(
    spark, vocabulary, library, broadcast_bytes
):
    rng = random.Random(7)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_random_text(rng, 200, 300) for _ in range(40)),
    ]
    texts += ["".join(rng.choices("ab  1'st\n\xa0\u2003é!", k=60)) for _ in range(400)]
    rows = [
        *enumerate(texts),
        (3, EDGE_CASE_TEXTS[3]),
        (3, "another text"),
        (None, "nameless"),
    ]
    with simulate_large_input(spark):
        docs = with_conflicting_columns(create_documents_df(spark, rows))
        result = bpe.encode(docs, vocabulary, broadcast_bytes=broadcast_bytes)
        actual = Counter((row.doc_id, *row.token_ids) for row in result.collect())
    assert actual == Counter(
        (doc_id, *library.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    )
    assert_extra_columns_preserved(result, replaced=("token_ids",))


def test_materialized_words_and_rare_ids_are_not_reshuffled(
    spark, vocabulary, monkeypatch
):
    plans, original_store = [], tables.store

    def capture_plan_and_store(rows, **options):
        plans.append(get_executed_plan(rows))
        return original_store(rows, **options)

    monkeypatch.setattr(tables, "store", capture_plan_and_store)
    docs = create_documents_df(
        spark, enumerate(generate_random_text(random.Random(n), 50) for n in range(20))
    )
    with simulate_large_input(spark):
        plans.append(get_executed_plan(bpe.encode(docs, vocabulary, broadcast_bytes=0)))
    # Expected shuffles: counts by word, occurrences by word then document, outlines by document.
    assert [len(re.findall("Exchange hashpartitioning", plan)) for plan in plans] == [
        1,
        2,
        1,
    ]


def test_encode_decode_round_trip_preserves_text(spark, vocabulary):
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, generate_random_text(random.Random(8), 300_000), "after"]
        )
    )
    result = bpe.decode(
        bpe.encode(create_documents_df(spark, rows), vocabulary), vocabulary
    )
    assert dict(result.select("doc_id", "decoded").collect()) == {
        doc_id: text or "" for doc_id, text in rows
    }


def test_decode_matches_reference_tokenizer_without_shuffle(spark, vocabulary, library):
    rng = random.Random(9)
    id_lists = [
        rng.choices([*range(90, 260), 50256], k=rng.randrange(90)) for _ in range(60)
    ]
    rows = [
        (None, ids)
        for ids in (*id_lists, id_lists[0], [], None, [64, None, 99_999, 65])
    ]
    with simulate_large_input(spark):
        tokens_df = spark.createDataFrame(rows, "doc_id long, token_ids array<int>")
        result = bpe.decode(with_conflicting_columns(tokens_df), vocabulary)
        actual = [row.decoded for row in result.collect()]
    expected = [
        library.decode(ids, skip_special_tokens=False)
        for ids in (*id_lists, id_lists[0])
    ]
    assert actual == [*expected, "", "", "ab"]
    assert "Exchange" not in get_executed_plan(result)
    assert_extra_columns_preserved(result, replaced=("token_ids", "decoded"))


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(TOKENIZER_DIR / "word_bpe_49k.json")


def test_empty_table(spark, vocabulary):
    assert (
        bpe.decode(
            bpe.encode(create_documents_df(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )
