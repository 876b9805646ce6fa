"""DuckDB SQL reference implementation of the benchmark overlap report, used in tests."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP = f"""
    WITH docs AS MATERIALIZED (
        SELECT row_number() OVER () AS row_no, doc_id, {_WORDS_SQL} AS words FROM documents
    ), items AS (
        SELECT item_id, words, least(len(words), 10) AS width
        FROM (SELECT item_id, {_WORDS_SQL} AS words FROM benchmark)
        WHERE len(words) > 0
    ), item_windows AS (
        SELECT item_id, unnest([
            array_to_string(words[i : i + width - 1], ' ')
            FOR i IN range(1, len(words) - width + 2)
        ]) AS phrase
        FROM items
    ), doc_words AS (
        SELECT row_no, generate_subscripts(words, 1) AS first_word, unnest(words) AS word FROM docs
    ), doc_windows AS (
        SELECT row_no, width, first_word, array_to_string(ahead[1 : width], ' ') AS phrase
        FROM (
            SELECT *, list(word) OVER (
                PARTITION BY row_no ORDER BY first_word ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
            ) AS ahead
            FROM doc_words
        ) JOIN (SELECT DISTINCT width FROM items) ON width <= len(ahead)
    ), hits AS (
        SELECT row_no, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
               string_agg(DISTINCT item, ',' ORDER BY item) AS listed
        FROM (
            SELECT row_no, item_id::VARCHAR AS item,
                   unnest(range(first_word, first_word + width)) AS word
            FROM doc_windows JOIN item_windows USING (phrase)
        )
        GROUP BY row_no
    )
    SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
           coalesce(n_items, 0) AS n_items, sha256(coalesce(listed, '')) AS items_sha256,
           hits.row_no IS NOT NULL AS contaminated
    FROM docs LEFT JOIN hits ON docs.row_no = hits.row_no
"""
