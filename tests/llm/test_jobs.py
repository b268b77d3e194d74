"""End-to-end job tests, checked against Python or SQL references or by held-out accuracy."""

import hashlib
import html
import math
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from fadeline.llm import definitions, jobs
from tests.llm import (
    test_bpe,
    test_decontamination,
    test_line_dedup,
    test_lm_scoring,
    test_simhash,
    test_substring_dedup,
    test_top_k,
)
from tests.llm.support import collect_row_counts


def sha256(text):
    return hashlib.sha256(
        text if isinstance(text, bytes) else text.encode()
    ).hexdigest()


def assign_fold(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5


def read(folder, table_name, *columns):
    table = pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
    return sorted(zip(*table.to_pydict().values()))


def run_duckdb_query(query, folder):
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark", "embeddings"):
            connection.read_parquet(f"{folder}/{table_name}.parquet").create_view(
                table_name
            )
        return Counter(connection.sql(query).fetchall())


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def docs(folder):
    return read(folder, "documents", "doc_id", "text")


def test_benchmark_contamination(spark, folder, docs):
    items = read(folder, "benchmark", "item_id", "text")
    expected = []
    for doc_id, text in docs:
        n_words, n_hit, item_ids, contaminated = (
            test_decontamination.reference_contamination(text, items)
        )
        expected.append(
            (
                doc_id,
                n_words,
                n_hit,
                len(item_ids),
                sha256(",".join(item_ids)),
                contaminated,
            )
        )
    actual = collect_row_counts(
        jobs.benchmark_contamination(spark, folder).drop("spans"), "*"
    )
    assert (
        actual
        == Counter(expected)
        == run_duckdb_query(definitions.BENCHMARK_CONTAMINATION_SQL, folder)
    )
    assert any(row[-1] for row in expected)


def test_simhash_groups(spark, folder, docs):
    expected = Counter(
        (doc_id, f"{simhash:016x}", cluster)
        for doc_id, simhash, cluster in test_simhash.reference_simhash_clusters(docs)
    )
    assert collect_row_counts(jobs.simhash_groups(spark, folder), "*") == expected


def test_repeated_substrings(spark, folder, docs):
    expected = (
        (*row, sha256(deduped_text))
        for *row, deduped_text in test_substring_dedup.reference_substring_dedup(
            docs, 35
        )
    )
    actual = collect_row_counts(jobs.repeated_substrings(spark, folder), "*")
    assert (
        actual
        == Counter(expected)
        == run_duckdb_query(definitions.REPEATED_SUBSTRINGS_SQL, folder)
    )


def test_document_languages(spark, folder):
    labels = dict(read(folder, "documents", "doc_id", "lang"))
    held_out = jobs.document_languages(spark, folder).filter("held_out").collect()
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in labels if assign_fold(doc_id) == 0
    }
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) > 0.9


def test_repeated_lines(spark, folder, docs):
    actual = collect_row_counts(jobs.repeated_lines(spark, folder), "*")
    expected = test_line_dedup.reference_line_dedup(docs)
    assert (
        actual == expected == run_duckdb_query(definitions.REPEATED_LINES_SQL, folder)
    )


def test_nearest_embeddings(spark, folder):
    rows = read(folder, "embeddings", "vec_id", "embedding")
    vectors = [
        (vec_id, [math.floor(64 * x) for x in embedding]) for vec_id, embedding in rows
    ]
    expected = test_top_k.reference_top_k(
        [row for row in vectors if row[0] % 20 == 0], vectors, 20
    )
    actual = collect_row_counts(jobs.nearest_embeddings(spark, folder), "*")
    assert (
        actual
        == Counter(expected)
        == run_duckdb_query(definitions.NEAREST_EMBEDDINGS_SQL, folder)
    )


def test_page_texts_generalizes_beyond_training_sample(spark, data_root):
    expected = Counter()
    for page_id, url, page_html in read(
        data_root / "sf0.1", "pages", "page_id", "url", "html"
    ):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        expected[page_id, url, text, len(text)] += 1
    assert (
        collect_row_counts(jobs.page_texts(spark, str(data_root / "sf0.1")), "*")
        == expected
    )


def test_token_round_trips(spark, folder, docs):
    tokenizer = Tokenizer.from_file(str(test_bpe.TOKENIZER_FILE))
    expected = Counter()
    for doc_id, text in docs:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        expected[doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text)] += 1
    assert collect_row_counts(jobs.token_round_trips(spark, folder), "*") == expected


def test_url_verdicts(spark, folder):
    rows = sorted(jobs.url_verdicts(spark, folder).collect())
    for row, (page_id, url) in zip(
        rows, read(folder, "pages", "page_id", "url"), strict=True
    ):
        host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
        matching_rules = [
            (len(site + path_prefix), site + path_prefix, verdict)
            for verdict, site, path_prefix in jobs.SITE_RULES
            if f".{host}".endswith(f".{site}") and path.startswith(path_prefix)
        ]
        _, rule, verdict = max(matching_rules, default=(0, None, row.verdict))
        assert row[:5] == (page_id, host, path, rule, verdict)
        assert verdict in ("allow", "block")


def test_document_likelihoods(spark, folder, docs):
    train_texts = [text for doc_id, text in docs if assign_fold(doc_id) != 1]
    expected = list(
        test_lm_scoring.reference_unigram_scores(
            train_texts, [text for _, text in docs]
        )
    )
    rows = sorted(jobs.document_likelihoods(spark, folder).collect())
    np.testing.assert_allclose(
        [(r.n_tokens, r.n_known, r.base_score) for r in rows], expected
    )
    assert {row.train_tokens for row in rows} == {
        sum(r.n_tokens for r in rows if not r.held_out)
    }
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
