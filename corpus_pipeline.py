"""Pipeline that converts raw documents into training tokens.

Each stage reads the full output of the previous stage from Parquet in shared storage.
"""

from pyspark.sql import DataFrame, SparkSession

from fadeline.llm import jobs, stages, tables

STAGES = [
    ("language_id", stages.keep_known_languages),
    ("line_dedup", stages.cut_repeated_lines),
    ("simhash_near_dedup", stages.keep_one_of_near_copies),
    ("benchmark_decontamination", stages.drop_contaminated),
    ("bpe_encoding", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final output."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = tables.store(stage(spark, docs, sf_dir))
    return docs
