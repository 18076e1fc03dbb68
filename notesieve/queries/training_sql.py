"""DuckDB reference SQL for the feature queries."""

from notesieve.queries.scoring_sql import EXAMPLE_TOKENS_SQL

TFIDF_WEIGHTS_SQL = r"""
WITH texts AS (SELECT DISTINCT example_id, text FROM train_examples WHERE text IS NOT NULL)
SELECT example_id, word, count(*)::INTEGER AS tf, count(*) OVER (PARTITION BY word) AS df,
    tf * ln(((SELECT count(*) FROM texts) + 1) / (df + 1)) AS weight
FROM (SELECT example_id, unnest(regexp_extract_all(lower(text), '[\pL\pN]+')) AS word FROM texts)
GROUP BY example_id, word
"""

ENCODINGS_SQL = f"""
SELECT example_id, min(n_tokens) AS n_tokens, list(mean ORDER BY place) AS features
FROM (
    SELECT example_id, place, count(*)::INTEGER AS n_tokens, avg(number) AS mean
    FROM (
        SELECT example_id, unnest(embedding) AS number, unnest(range(len(embedding))) AS place
        FROM ({EXAMPLE_TOKENS_SQL})
    )
    GROUP BY ALL
)
GROUP BY ALL
"""
