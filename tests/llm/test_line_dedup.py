import random
import re
from collections import Counter

from pyspark.sql.functions import col, concat, lit, md5, when

from fadeline.llm.line_dedup import remove_repeated_lines
from tests.llm.support import (
    simulate_large_input,
    assert_extra_columns_preserved,
    collect_row_counts,
    create_documents_df,
    get_executed_plan,
    with_conflicting_columns,
)


def reference_line_dedup(rows):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        lines, removed_indices = text.split("\n") if text else [], set()
        for n in range(len(lines) - 2):
            window = tuple(lines[n : n + 3])
            if window in seen and "".join(window).strip():
                removed_indices.update(range(n, n + 3))
            seen.add(window)
        deduped_text = text and "\n".join(
            line for n, line in enumerate(lines) if n not in removed_indices
        )
        results[doc_id, text] = doc_id, len(lines), len(removed_indices), deduped_text
    return Counter(results[row] for row in rows)


def test_removes_later_duplicate_windows_and_merges_overlaps(spark):
    rows = [
        (2, "x\na\nb\nc\nd\ny"),
        (1, "a\nb\nc\nd"),
        (3, "a\nb\nq\nc\nd"),
        (4, "ab\n\nc\nz"),
    ]
    result = remove_repeated_lines(create_documents_df(spark, rows))
    assert dict(result.select("doc_id", "text").collect()) == {**dict(rows), 2: "x\ny"}
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(result))


def test_matches_brute_force_on_edge_cases(spark):
    rng = random.Random(5)
    choices = ["", " ", "a", "A", "b", "é", "c\r", "long line"]
    texts = ["\n".join(rng.choices(choices, k=rng.randrange(12))) for _ in range(150)]
    texts += [
        None,
        "",
        "\n" * 9,
        "same\n" * 6,
        *["top\nof\npage\n" + str(n) for n in range(200)],
    ]
    texts.append("\n".join(str(n % 30_000) for n in range(60_000)))
    duplicate_row = (900, "p\nq\nr\np\nq\nr")
    rows = [
        *enumerate(texts, -5),
        duplicate_row,
        duplicate_row,
        (None, "top\nof\npage\nend"),
    ]
    with simulate_large_input(spark):
        result = remove_repeated_lines(
            with_conflicting_columns(create_documents_df(spark, rows))
        )
        assert collect_row_counts(
            result, "doc_id", "n_lines", "n_removed", "text"
        ) == reference_line_dedup(rows)
    assert_extra_columns_preserved(result, replaced=("n_removed",))


def test_line_removals_do_not_leak_between_documents_with_null_ids(spark):
    # Use enough texts to cause collisions in any 32-bit hash.
    unique_line = md5(col("id").cast("string"))
    first_line = when(col("id") % 2 == 0, "top").otherwise(unique_line)
    text = concat(first_line, lit("\nof\npage\n"), unique_line)
    docs = spark.range(300_000).select(
        lit(None).cast("long").alias("doc_id"), text.alias("text")
    )
    counts = remove_repeated_lines(docs).groupBy("n_removed").count()
    assert dict(counts.collect()) == {0: 150_001, 3: 149_999}


def test_empty_table(spark):
    assert remove_repeated_lines(create_documents_df(spark, [])).collect() == []
