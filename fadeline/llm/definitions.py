"""Reference implementations of some corpus jobs in DuckDB SQL, over the tables in a data directory.

The queries assume unique ids and are not designed to scale.
"""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, text FROM benchmark
), worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS list
    FROM texts
), words AS (
    SELECT doc_id, item_id, len(list) AS n, unnest(range(len(list))) AS place, unnest(list) AS word
    FROM worded
), ahead AS (
    SELECT *, list(word) OVER (
        PARTITION BY doc_id, item_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    ) AS run
    FROM words
), hits AS (
    SELECT doc.doc_id, item.item_id, unnest(range(doc.place, doc.place + len(item.run))) AS place
    FROM ahead doc JOIN ahead item ON doc.run = item.run
    WHERE doc.doc_id IS NOT NULL AND item.doc_id IS NULL AND len(item.run) = 13
    UNION ALL
    SELECT doc.doc_id, item.item_id, unnest(range(doc.place, doc.place + item.n))
    FROM ahead doc JOIN ahead item ON doc.word = item.word AND doc.run[1:item.n] = item.run
    WHERE doc.doc_id IS NOT NULL AND item.doc_id IS NULL AND item.n < 13 AND item.place = 0
), found AS (
    SELECT doc_id, count(DISTINCT place) AS hit, list_sort(list_distinct(list(item_id))) AS items
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(list) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM worded LEFT JOIN found USING (doc_id)
WHERE doc_id IS NOT NULL
"""

REPEATED_SUBSTRINGS_SQL = r"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS list FROM documents
), words AS (
    SELECT doc_id, len(list) AS n, unnest(range(len(list))) AS place, unnest(list) AS word
    FROM worded
), ahead AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING
    ) AS run
    FROM words
), judged AS (
    SELECT doc_id, place, word, place + 35 <= n AND count(*) OVER (PARTITION BY run) > 1 AS repeats
    FROM ahead
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS gone
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

REPEATED_LINES_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(text, chr(10)) AS list FROM documents WHERE text <> ''
), lines AS (
    SELECT doc_id, unnest(range(len(list))) AS place, unnest(list) AS line FROM split
), ahead AS (
    SELECT *, line || chr(10) || lead(line) OVER doc || chr(10) || lead(line, 2) OVER doc AS run
    FROM lines WINDOW doc AS (PARTITION BY doc_id ORDER BY place)
), judged AS (
    SELECT *, coalesce(regexp_matches(run, '[^\x20\x09-\x0D]'), false)
              AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1 AS repeats
    FROM ahead
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING) AS gone
    FROM judged
), cut AS (
    SELECT doc_id, count(*) AS total, count(*) FILTER (gone) AS removed,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT gone), '') AS kept
    FROM covered GROUP BY doc_id
)
SELECT doc_id, coalesce(total, 0) AS n_lines, coalesce(removed, 0) AS n_removed,
       coalesce(kept, text) AS text
FROM documents LEFT JOIN cut USING (doc_id)
"""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id,
           list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 20 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 20
"""
