"""Brute-force DuckDB reference queries for the exact corpus jobs: no indexing, hashing or pruning."""

from __future__ import annotations

import string


def _words_cte(text_expr: str) -> str:
    """Build the ``texts`` CTE (numbered in id order) and the ``words`` CTE (1-based positions)."""
    return rf"""
    texts AS MATERIALIZED (
        SELECT row_number() OVER (ORDER BY doc_id NULLS LAST, text) AS row_no, doc_id,
            regexp_extract_all(coalesce({text_expr}, ''), '[^\x20\x09-\x0D]+') AS word_list
        FROM documents),
    words AS (
        SELECT row_no, len(word_list) AS n_words, unnest(word_list) AS word,
            generate_subscripts(word_list, 1) AS place
        FROM texts)"""


_LOWERCASE_TEXT = (
    f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
)
_IS_FINITE = "len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)"

DOCUMENT_CLUSTERS_SQL = f"""
WITH RECURSIVE {_words_cte(_LOWERCASE_TEXT)},
    shingles AS MATERIALIZED (
        SELECT DISTINCT row_no,
            concat_ws(' ', word, lead(word) OVER onward, lead(word, 2) OVER onward) AS shingle
        FROM words
        WINDOW onward AS (PARTITION BY row_no ORDER BY place)
        QUALIFY place <= greatest(n_words - 2, 1)),
    sizes AS (SELECT row_no, count(*) AS size FROM shingles GROUP BY row_no),
    shared AS (
        SELECT one.row_no AS a, other.row_no AS b, count(*) AS n_shared
        FROM shingles one JOIN shingles other USING (shingle)
        GROUP BY ALL),
    links AS MATERIALIZED (
        SELECT a, b
        FROM shared JOIN sizes one ON one.row_no = a JOIN sizes other ON other.row_no = b
        WHERE 100 * n_shared >= 90 * (one.size + other.size - n_shared)),
    reached(row_no, id) AS (
        SELECT row_no, doc_id FROM texts
        UNION
        SELECT links.b, id FROM reached JOIN links ON links.a = reached.row_no),
    components AS (SELECT row_no, min(id) AS component_id FROM reached GROUP BY row_no)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id
FROM texts JOIN components USING (row_no) LEFT JOIN sizes USING (row_no)
"""

DEDUPLICATED_WORDS_SQL = f"""
WITH {_words_cte("text")},
    phrases AS (
        SELECT *, string_agg(word, ' ') OVER (
            PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS phrase
        FROM words),
    repeats AS (
        SELECT row_no, place, word, place + 19 <= n_words
            AND row_number() OVER (PARTITION BY phrase ORDER BY row_no, place) > 1 AS is_repeat
        FROM phrases),
    judged AS (
        SELECT *, bool_or(is_repeat) OVER (
            PARTITION BY row_no ORDER BY place ROWS 19 PRECEDING) AS is_removed
        FROM repeats),
    totals AS (
        SELECT row_no, count(*) FILTER (is_removed) AS n_removed,
            string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed) AS kept
        FROM judged GROUP BY row_no)
SELECT doc_id, len(word_list) AS n_words, coalesce(n_removed, 0) AS n_removed,
    sha256(coalesce(kept, '')) AS kept_sha256
FROM texts LEFT JOIN totals USING (row_no)
"""

TOP_INNER_PRODUCTS_SQL = f"""
WITH usable AS (
        SELECT vec_id, min(embedding) AS embedding FROM embeddings
        WHERE vec_id IS NOT NULL AND {_IS_FINITE} GROUP BY vec_id),
    quantised AS (SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS steps FROM usable),
    scored AS (
        SELECT asked.vec_id AS query_id, held.vec_id,
            coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(asked.steps, held.steps)]), 0)
                ::BIGINT AS score
        FROM quantised asked JOIN quantised held ON asked.vec_id != held.vec_id
        WHERE asked.vec_id % 20 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 20
"""
