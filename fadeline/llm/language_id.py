"""Compression-based language identification: predict the language with the shortest code length.

One of the trained languages always ranks first, even for text in another script. Scores are
therefore normalized against an unknown-language baseline that encodes the bytes uncompressed.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, map_from_arrays, octet_length

from fadeline.llm import tables
from fadeline.llm.batches import (
    as_bytes,
    get_lengths,
    map_slices,
    sum_segments,
    broadcast_with_class,
    sliced_udf,
)
from fadeline.llm.ppm import MAX_ORDER, ContextTree, encode_ngrams

UNDETERMINED = "und"
LETTER = r"\p{L}"
MAX_LANGUAGES = 10_000
# Penalty on the unknown-language baseline, so one unusual word cannot make it win on a short text.
FOREIGN_PRIOR_BITS = 64

_PREDICTION_FIELDS = ("lang_pred", "score", "bits_per_byte")
_PREDICTION_SCHEMA = "struct<lang_pred:string, score:double, bits_per_byte:double>"


@dataclass(frozen=True)
class LanguageModels:
    """A frozen context tree for each language, in alphabetical order."""

    order: int
    trees: Mapping[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each text (columns) under each language (rows)."""
        ngram_indices, ngrams = pd.factorize(
            encode_ngrams(as_bytes(texts), self.order), size_hint=1 << 16
        )
        lengths = get_lengths(texts)
        costs = (
            tree.code_lengths(ngrams)[ngram_indices] for tree in self.trees.values()
        )
        return np.array([sum_segments(cost, lengths) for cost in costs])

    def judge(self, texts: pa.Array) -> list[tuple]:
        """Return the predicted language, score and bits per byte of each text."""
        predictions = [(UNDETERMINED, 0.0, None)] * len(texts)
        valid_rows = np.flatnonzero(
            pc.match_substring_regex(texts, LETTER).fill_null(False)
        )
        if self.trees and len(valid_rows):
            valid_texts = texts.take(valid_rows)
            languages = list(self.trees)
            bits = self.code_lengths(valid_texts)
            lengths = get_lengths(valid_texts)
            min_bits = bits.min(axis=0)
            candidate_bits = np.vstack([bits, 8 * lengths + FOREIGN_PRIOR_BITS])
            scores = np.exp2(-np.logaddexp2.reduce(min_bits - candidate_bits))
            bits_per_byte = min_bits / lengths
            for row, best_index, score, bit_rate in zip(
                valid_rows, bits.argmin(axis=0), scores, bits_per_byte
            ):
                predictions[row] = (languages[best_index], score, bit_rate)
        return predictions


def fit_languages(
    train_df: DataFrame,
    order: int = 4,
    *,
    sample_bytes: int = 8 << 20,
    max_bytes: int = 64 << 20,
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageModels:
    """Fit a model per language by counting contexts of up to `order` bytes in labelled texts.

    Each language is trained on a deterministic sample of whole texts (at least one) totalling about
    `sample_bytes`. Duplicates count once. Rows with a null label or no text are ignored. The models
    are broadcast, so the rarest n-grams are pruned if the measured size of the counts exceeds
    `max_bytes`.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be within 0 to {MAX_ORDER}")
    labelled_df = train_df.select(
        col(label_col).cast("string").alias("lang"),
        col(text_col).cast("string").alias("text"),
    ).where("lang IS NOT NULL AND text <> ''")
    sample_key = tables.deterministic_rand("text")
    fraction = greatest(sample_bytes / F.sum(octet_length("text")), F.min(sample_key))
    fractions = dict(labelled_df.groupBy("lang").agg(fraction).take(MAX_LANGUAGES + 1))
    if len(fractions) > MAX_LANGUAGES:
        raise ValueError(f"{label_col} holds more than {MAX_LANGUAGES} languages")
    if not fractions:
        return LanguageModels(order, {})

    fraction_map = map_from_arrays(lit(list(fractions)), lit(list(fractions.values())))
    sample_df = labelled_df.where(sample_key <= fraction_map[col("lang")]).distinct()
    counts_df = map_slices(
        sample_df,
        lambda batch: _count_ngrams(batch, order),
        "lang string, gram long, n long",
        "text",
    )
    totals_df = tables.store(
        counts_df.groupBy("lang", "gram").agg(F.sum("n").alias("uses"))
    )
    top_ngrams_pdf = tables.select_hot_keys(totals_df, max_bytes).toArrow().to_pandas()
    trees = {
        language: ContextTree(rows["gram"].to_numpy(), rows["uses"].to_numpy())
        for language, rows in top_ngrams_pdf.groupby("lang")
    }
    return LanguageModels(order, trees)


def identify_languages(
    docs_df: DataFrame, models: LanguageModels, *, text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred`, its probability `score` and `bits_per_byte`, using only the text column.

    The prior over languages is uniform, and ties are broken alphabetically. Text that is null or
    has no letters gets `und` with score 0, as does all text if no language was trained. Text that
    no model compresses gets the closest language, with a score near 0.
    """
    broadcast_models = broadcast_with_class(docs_df.sparkSession, models)
    predict_udf = sliced_udf(
        lambda texts: broadcast_models.value.judge(texts),
        _PREDICTION_SCHEMA,
        limit=2 << 20,
    )
    prediction = predict_udf(col(text_col).cast("string"))
    return docs_df.withColumns({name: prediction[name] for name in _PREDICTION_FIELDS})


def _count_ngrams(batch: pa.RecordBatch, order: int) -> list:
    languages = batch["lang"].unique()
    ngram_counts = []
    for language in languages:
        texts = batch["text"].filter(pc.equal(batch["lang"], language))
        ngram_counts.append(
            np.unique(encode_ngrams(as_bytes(texts), order), return_counts=True)
        )
    ngrams, counts = zip(*ngram_counts)
    lang_indices = np.repeat(
        np.arange(len(languages)), [len(lang_ngrams) for lang_ngrams in ngrams]
    )
    return [
        languages.take(lang_indices),
        np.concatenate(ngrams),
        np.concatenate(counts),
    ]
