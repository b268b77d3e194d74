"""Jobs that run each corpus operator on a data directory.

The directory holds the Parquet tables `documents` (doc_id, text, lang, source, n_chars),
`benchmark` (item_id, text), `labels` (doc_id, quality, toxic), `pages` (page_id, url, html) and
`embeddings` (vec_id, embedding). Long outputs are reported as SHA-256 digests, so runs are cheap
to compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    to_json,
    trim,
    when,
)

from fadeline import workspace
from fadeline.llm import bpe, url_filter
from fadeline.llm.bpe_vocabulary import Vocabulary
from fadeline.llm.decontamination import find_contamination
from fadeline.llm.html_extraction import extract_main_text, fit_block_labeller
from fadeline.llm.language_id import fit_languages, identify_languages
from fadeline.llm.line_dedup import remove_repeated_lines
from fadeline.llm.lm_scoring import fit_language_model, score_documents
from fadeline.llm.simhash import near_duplicate_groups
from fadeline.llm.substring_dedup import remove_repeated_substrings
from fadeline.llm.top_k import quantize, top_k_inner_products
from fadeline.llm.url_filter import ALLOW, BLOCK

TOKENIZER_FILE = "byte_bpe_50k.json"
FOLDS = 5

# Static allowlist and blocklist entries, as (verdict, host, path).
SITE_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table; if it is a few small files, repartition by its first column to use all cores."""
    df = spark.read.parquet(f"{data_dir}/{table_name}.parquet")
    if len(df.inputFiles()) >= spark.sparkContext.defaultParallelism:
        return df
    return workspace.repartition_if_small(df, df[0])


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark using word 13-grams."""
    benchmark_df = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    overlap_df = find_contamination(
        read_table(spark, data_dir, "documents"), benchmark_df, 13, min_percent=5
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _sha256(array_join("item_ids", ",")).alias("items_sha256"),
        "contaminated",
        "spans",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SimHashes over 3-word shingles and group documents within Hamming distance 2."""
    groups_df = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle=3, radius=2
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated spans of at least 35 words; report counts and the remaining text's digest."""
    deduped_df = remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), min_words=35
    )
    normalized_text = trim(regexp_replace("text", r"[\t-\r ]{2,}|[\t-\r]", " "))
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", _sha256(normalized_text).alias("kept_sha256")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with models trained on all but one held-out fold."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = _assign_fold() == 0
    predictions_df = identify_languages(
        docs_df, fit_languages(docs_df.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each document's three-line windows that occur earlier in the corpus."""
    deduped_df = remove_repeated_lines(
        read_table(spark, data_dir, "documents"), window=3
    )
    return deduped_df.select("doc_id", "n_lines", "n_removed", "text")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 inner products for every twentieth vector, quantised in steps of 1/64."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    vectors_df = embeddings_df.select(
        "vec_id", quantize(col("embedding"), 64).alias("vector")
    )
    return top_k_inner_products(
        vectors_df.filter(col("vec_id") % 20 == 0), vectors_df, k=20
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages_df = read_table(spark, data_dir, "pages")
    texts_df = extract_main_text(pages_df, fit_block_labeller(pages_df))
    return texts_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode every document; report the token count and digests of the ids and text."""
    return encode_and_decode(
        read_table(spark, data_dir, "documents"), tokenizer_path
    ).drop("token_ids")


def encode_and_decode(
    docs_df: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's `token_ids`, token count, and digests of the ids and decoded text.

    `tokenizer_path` defaults to the byte-level BPE file in the TOKENIZER_DIR directory.
    """
    vocabulary = Vocabulary(
        tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return bpe.encode(docs_df, vocabulary, round_trip=True).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        _sha256(btrim(to_json("token_ids"), lit("[]"))).alias("ids_sha256"),
        _sha256(col("decoded")).alias("decoded_sha256"),
        "token_ids",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page using `SITE_RULES`, falling back to rules mined from the labels.

    For rule mining, a page counts as blocked if the label matching its id is toxic or low quality.
    """
    pages_df = read_table(spark, data_dir, "pages").select("page_id", "url")
    should_block = (col("toxic") == 1) | (col("quality") == 0)
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet").select(
        col("doc_id").alias("page_id"),
        when(should_block, BLOCK).when(~should_block, ALLOW).alias("verdict"),
    )
    mined_rules = url_filter.mine_rules(pages_df.join(labels_df, "page_id"))
    verdicts_df = url_filter.filter_urls(
        pages_df, url_filter.site_rules(spark, SITE_RULES), mined_rules
    )
    return verdicts_df.select(
        "page_id", "host", "path", "rule", "verdict", "mined_rule", "confidence"
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on all but one held-out fold."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = _assign_fold() == 1
    model = fit_language_model(docs_df.filter(~is_held_out))
    return score_documents(docs_df, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def _assign_fold() -> Column:
    """Assign each document to one of `FOLDS` folds by hashing its id; null ids get -1 (no fold)."""
    return coalesce(crc32(col("doc_id").cast("string")) % FOLDS, lit(-1))


def _sha256(text: Column) -> Column:
    return sha2(text, 256)
