"""Document cleaning stages. Each takes (spark, docs, data_dir) and returns a document DataFrame."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from fadeline.llm import jobs
from fadeline.llm.decontamination import find_contamination
from fadeline.llm.language_id import LETTER, fit_languages, identify_languages
from fadeline.llm.line_dedup import remove_repeated_lines
from fadeline.llm.simhash import drop_near_duplicates

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Fit models on the `lang` labels and drop documents scoring below `MIN_LANGUAGE_SCORE`.

    This drops texts in an unseen script, as well as null texts and texts without letters. If no
    row has a language label, only null texts and texts without letters are dropped.
    """
    models = fit_languages(docs)
    if not models.trees:
        return docs.filter(col("text").rlike(LETTER))
    scored = identify_languages(_pack_rows(docs), models)
    return scored.filter(col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def cut_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove previously seen three-line spans, recompute `n_chars` and drop texts left blank."""
    without_text = struct("*").withField("text", lit("")).alias("row")
    deduped = remove_repeated_lines(
        docs.select(without_text, "doc_id", "text"), window=3
    )
    changed = col("n_removed") > 0
    length = when(changed, F.length("text")).otherwise(col("row.n_chars"))
    row = col("row").withField("text", col("text")).withField("n_chars", length)
    return (
        deduped.filter(~changed | col("text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate by SimHash (Hamming distance <= 2), keeping the smallest id in each group."""
    return drop_near_duplicates(docs, shingle=3, radius=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents where at least 5% of the text matches the `benchmark` table in `data_dir`."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    flagged = find_contamination(_pack_rows(docs), benchmark, window=13, min_percent=5)
    return flagged.filter(~col("contaminated")).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each document's `token_ids`, token count and encode/decode round-trip digests."""
    return jobs.encode_and_decode(docs)


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Pack each row into a struct so that operators cannot overwrite its original columns."""
    return docs.select(struct("*").alias("row"), "doc_id", "text")
