import random

import pytest

import corpus_pipeline
from fadeline.llm import tables
from tests.llm.support import (
    assert_extra_columns_preserved,
    generate_random_text,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(13)
    path = tmp_path_factory.mktemp("corpus")
    base_text = generate_random_text(rng, 3000)
    benchmark_text = generate_random_text(rng, 20)
    boilerplate = "all\nrights\nreserved"
    texts = [
        (1, f"{generate_random_text(rng, 50)}\n{boilerplate}"),
        (2, f"{boilerplate}\nown words"),
        (3, boilerplate),
        (4, base_text),
        (5, f"{base_text} more"),
        (6, f"{generate_random_text(rng, 30)} {benchmark_text}"),
        (7, "12345 !!!"),
        (8, None),
        (9, ""),
        *[(10, generate_random_text(rng, 40))] * 2,
        (None, generate_random_text(rng, 50_000)),
    ]
    rows = [
        (doc_id, text, None if doc_id == 4 else "xx", None, len(text or ""))
        for doc_id, text in texts
    ]
    spark.createDataFrame(rows, DOCUMENT_SCHEMA).write.parquet(
        f"{path}/documents.parquet"
    )
    benchmark_df = spark.createDataFrame(
        [(1, benchmark_text)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, folder):
    docs = with_conflicting_columns(spark.read.parquet(f"{folder}/documents.parquet"))
    doc_ids_by_stage, input_dtypes = [], docs.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = tables.store(stage(spark, docs, folder))
        doc_ids_by_stage.append(
            [row.doc_id for row in docs.orderBy("doc_id").collect()]
        )
        assert docs.dtypes == input_dtypes
    assert doc_ids_by_stage == [
        [None, 1, 2, 3, 4, 5, 6, 10, 10],
        [None, 1, 2, 4, 5, 6, 10, 10],
        [None, 1, 2, 4, 6, 10],
        [None, 1, 2, 4, 10],
    ]
    assert docs.filter("doc_id = 2").select("text", "n_chars").first() == (
        "own words",
        9,
    )
    assert_extra_columns_preserved(docs)
    tokenized_rows = (
        corpus_pipeline.STAGES[-1][1](spark, docs, folder).orderBy("doc_id").collect()
    )
    assert [row.doc_id for row in tokenized_rows] == doc_ids_by_stage[-1]
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in tokenized_rows)


def test_unlabeled_corpus_rejects_only_texts_without_letters(spark, folder):
    docs = spark.createDataFrame(
        [(1, "word", None, None, 4), (2, "1", None, None, 1)], DOCUMENT_SCHEMA
    )
    filtered_df = corpus_pipeline.STAGES[0][1](spark, docs, folder)
    assert [row.doc_id for row in filtered_df.collect()] == [1]


def test_rejects_text_in_unknown_language(spark, folder):
    texts = [
        ("the cat and the dog", "en"),
        ("the dog", None),
        ("Кошка и собака спят. " * 20, None),
    ]
    rows = [
        (doc_id, text, lang, None, len(text))
        for doc_id, (text, lang) in enumerate(texts)
    ]
    filtered_df = corpus_pipeline.STAGES[0][1](
        spark, spark.createDataFrame(rows, DOCUMENT_SCHEMA), folder
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [0, 1]


def test_empty_corpus_returns_no_rows(spark, folder, tmp_path):
    for table_name in ("documents", "benchmark"):
        df = spark.read.parquet(f"{folder}/{table_name}.parquet")
        df.limit(0).write.parquet(f"{tmp_path}/{table_name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
