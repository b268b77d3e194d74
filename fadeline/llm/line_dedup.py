"""Removing runs of lines that the corpus has already shown, with built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from fadeline.llm import tables

# Two 64-bit hashes, since one alone would collide among the 10^11 windows of a large corpus.
_HASH_COLUMNS = ["forward", "backward"]
_LINE_KEY = [*tables.DOCUMENT_KEY, "line"]


def remove_repeated_lines(
    docs: DataFrame, window: int = 3, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Cut later occurrences of line windows from the text; add `n_lines` and `n_removed`.

    Lines end at line feeds and are compared exactly. Of all places where the same `window`
    consecutive lines occur, the first by id and line number stays, with null ids last. Every line
    that another occurrence covers is removed. Windows overlap and are judged on the input.

    Windows of blank lines alone are ignored, and a text of fewer lines has no window. A null text
    stays null; it and the empty text have no lines. A text that loses every line becomes empty.
    Rows equal in id and text count as one document and get the same result.
    """
    key = tables.document_key(id_col, text_col)
    text = col(text_col).cast("string")
    places = tables.store(
        _hash_line_windows(docs.select(*key, split(text, "\n").alias("lines")), window)
    )
    counted = places.groupBy(_HASH_COLUMNS).agg(
        F.min(struct(*_LINE_KEY)).alias("first"), count("*").alias("uses")
    )
    repeats = tables.skew_aware_join(
        places, tables.store(counted.filter("uses > 1")), _HASH_COLUMNS, _LINE_KEY
    )
    covered = sequence("line", col("line") + window - 1)
    cuts = (
        repeats.filter(struct(*_LINE_KEY) != col("first"))
        .groupBy(tables.DOCUMENT_KEY)
        .agg(array_distinct(flatten(collect_set(covered))).alias("lines"))
    )

    def cut(found: Column) -> dict[str, Column]:
        n_lines = when(text != "", size(split(text, "\n"))).otherwise(0)
        return {
            text_col: when(found.isNull(), text).otherwise(
                _drop_lines(text, found["lines"])
            ),
            "n_lines": n_lines.cast("long"),
            "n_removed": coalesce(array_size(found["lines"]), lit(0)).cast("long"),
        }

    return tables.join_document_results(docs, cuts, key, cut)


def _hash_line_windows(docs: DataFrame, window: int) -> DataFrame:
    """The place and hashes of every window that is not blank."""
    lines = [col("lines")[col("line") + offset] for offset in range(window)]
    return (
        docs.withColumn(
            "line",
            explode(
                when(size("lines") >= window, sequence(lit(0), size("lines") - window))
            ),
        )
        .filter(concat(*lines).rlike(r"\S"))
        .select(
            *_LINE_KEY,
            xxhash64(*lines).alias("forward"),
            xxhash64(lit(window), *reversed(lines)).alias("backward"),
        )
    )


def _drop_lines(text: Column, removed: Column) -> Column:
    """Drop the lines with the given numbers, in time linear in the text."""

    def join_kept(lines: Column) -> Column:
        kept = array_except(sequence(lit(0), size(lines) - 1), removed)
        return array_join(transform(kept, lambda number: lines[number]), "\n")

    # Passing the lines as a lambda argument splits the text once instead of once for each line.
    return transform(array(split(text, "\n")), join_kept)[0]
