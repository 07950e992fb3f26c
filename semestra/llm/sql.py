"""DuckDB reference implementations of the corpus queries, used for expected results in tests."""

BACKOFF_SCORES = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row, doc_id,
           regexp_extract_all(lower(coalesce(text, '')), '[\pL\pN\pM]+') AS words
    FROM documents
), positions AS (
    SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), trigrams AS (
    SELECT *, lag(word) OVER text AS second, lag(word, 2) OVER text AS first
    FROM positions WINDOW text AS (PARTITION BY row ORDER BY place)
), counts AS (
    SELECT row, place,
           greatest(count(*) OVER () - count(*) OVER (PARTITION BY row), 1) AS c0,
           count(*) OVER (PARTITION BY word) - count(*) OVER (PARTITION BY word, row) AS c1,
           count(*) OVER (PARTITION BY word, second)
               - count(*) OVER (PARTITION BY word, second, row) AS c2,
           count(*) OVER (PARTITION BY word, second, first)
               - count(*) OVER (PARTITION BY word, second, first, row) AS c3
    FROM trigrams
), matches AS (
    SELECT row, least(place, 3) AS longest,
           CASE WHEN place > 2 AND c3 > 0 THEN 3 WHEN place > 1 AND c2 > 0 THEN 2
                WHEN c1 > 0 THEN 1 ELSE 0 END AS matched,
           [1 / c0, c1 / c0, c2 / lag(c1) OVER text, c3 / lag(c2) OVER text] AS frequencies
    FROM counts WINDOW text AS (PARTITION BY row ORDER BY place)
)
SELECT doc_id, count(matched) AS n_words,
       coalesce(sum(log10(frequencies[matched + 1] * pow(0.4, longest - matched))), 0)
           AS log10_score,
       count(*) FILTER (matched < longest) AS n_backed_off,
       pow(10, -log10_score / nullif(n_words, 0)) AS perplexity
FROM texts LEFT JOIN matches USING (row)
GROUP BY row, doc_id
"""
