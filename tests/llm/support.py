"""Helpers for tests that use small synthetic corpora."""

import random
from collections import Counter
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql.functions import lit

# Column names that the operators use internally or add to their output.
CONFLICTING_COLUMNS = (
    "doc version found uses salt parts row id key word words position first line lines kept draft"
    " fingerprint root score spans n_words n_removed token_ids decoded piece rule verdict host site"
    " url_key origin s v rank"
).split()


def create_documents_df(spark, rows):
    """Create a DataFrame from (doc_id, text) rows."""
    ids, texts = zip(*rows) if rows else ((), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return spark.createDataFrame(pa.table(columns))


def with_conflicting_columns(df):
    """Add any missing `CONFLICTING_COLUMNS`, plus a column whose name needs quoting."""
    extra_cols = [
        name for name in (*CONFLICTING_COLUMNS, "a.b c") if name not in df.columns
    ]
    return df.select("*", *(lit("mine").alias(name) for name in extra_cols))


def assert_extra_columns_preserved(result, replaced=()):
    row = result.first()
    assert all(
        row[name] == "mine"
        for name in (*CONFLICTING_COLUMNS, "a.b c")
        if name not in replaced
    )
    assert len(set(result.columns)) == len(result.columns)


def generate_random_text(
    rng: random.Random, n_words: int, vocab_size: int = 5000
) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def collect_row_counts(df, *columns) -> Counter:
    """Collect the selected columns and count the occurrences of each distinct row."""
    return Counter(map(tuple, df.select(*columns).collect()))


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def simulate_large_input(spark):
    """Disable automatic broadcast joins and shrink Arrow batches to exercise batch boundaries."""
    return settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
        },
    )
