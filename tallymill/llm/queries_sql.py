"""DuckDB versions of the corpus queries that can be expressed in SQL. Windows are compared as text, without hashing."""

_WORDS_SQL = r"SELECT *, row_number() OVER () AS row_no, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words FROM texts"
_TEXTS_SQL = "SELECT doc_id, coalesce(text, '') AS body FROM documents"

_NORMALIZED_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

_WORD_POSITIONS_SQL = "SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs"

BENCHMARK_CONTAMINATION = f"""
WITH docs AS MATERIALIZED (SELECT doc_id, row_number() OVER () AS row_no, {_NORMALIZED_WORDS_SQL} AS words FROM documents),
places AS ({_WORD_POSITIONS_SQL}),
items AS (SELECT item_id::VARCHAR AS item, {_NORMALIZED_WORDS_SQL} AS words FROM benchmark),
patterns AS (
    SELECT item, least(len(words), 10) AS width, array_to_string(words[start : start + 9], ' ') AS pattern
    FROM items, generate_series(1, greatest(len(words) - 9, 1)) AS starts(start)
    WHERE len(words) > 0
),
ahead AS (
    SELECT *, list(word) OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS next
    FROM places
),
windows AS (
    SELECT row_no, place, array_to_string(next[:width], ' ') AS pattern
    FROM ahead, (SELECT DISTINCT width FROM patterns)
),
hit_words AS (
    SELECT row_no, item, unnest(range(place, place + width)) AS hit FROM windows JOIN patterns USING (pattern)
),
hits AS (
    SELECT row_no, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hit_words GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (row_no)
"""

REPEATED_PASSAGES = f"""
WITH texts AS ({_TEXTS_SQL}), docs AS MATERIALIZED ({_WORDS_SQL}), places AS ({_WORD_POSITIONS_SQL}),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead = 35 AS is_whole
    FROM places WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
counted AS (SELECT row_no, place, word, is_whole AND count(*) OVER (PARTITION BY passage) > 1 AS repeats FROM windows),
marked AS (SELECT *, bool_or(repeats) OVER (PARTITION BY row_no ORDER BY place ROWS 34 PRECEDING) AS gone FROM counted),
cut AS (
    SELECT row_no, count(*) FILTER (gone) AS n_removed, string_agg(word, ' ' ORDER BY place) FILTER (NOT gone) AS rest
    FROM marked GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_removed, 0) AS n_removed, sha256(coalesce(rest, '')) AS kept_sha256
FROM docs LEFT JOIN cut USING (row_no)
"""
