"""DuckDB reference SQL for the work-list and ledger queries."""

KEYWORD_HITS_SQL = r"""
WITH phrases AS (
    SELECT array_to_string(regexp_extract_all(lower(keyword), '[\pL\pN]+'), ' ') AS phrase FROM search_terms
), spaced AS (
    SELECT doc_id, patient_id, ' ' || regexp_replace(lower(text), '[^\pL\pN]+', ' ', 'g') || ' ' AS words
    FROM notes
)
SELECT DISTINCT doc_id, patient_id
FROM spaced
WHERE EXISTS (SELECT 1 FROM phrases WHERE phrase <> '' AND contains(words, ' ' || phrase || ' '))
"""

WORK_LIST_SQL = f"SELECT doc_id, row_number() OVER (ORDER BY doc_id) AS row_id FROM ({KEYWORD_HITS_SQL})"

LISTING_RANGES_SQL = """
SELECT DISTINCT doc_id, row_id,
    row_id - ((row_id - 1) % 10000 + 10000) % 10000 AS range_start,
    range_start + 10000 AS range_end
FROM cohort
"""

# DuckDB's lower() does not implement Unicode's final-sigma rule.
LISTED_TEXTS_SQL = rf"""
SELECT DISTINCT row_id, doc_id, range_start, lower(regexp_replace(text, '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS text
FROM ({LISTING_RANGES_SQL}) JOIN notes USING (doc_id)
"""

LISTING_STATUS_SQL = r"""
SELECT row_id, doc_id, count(*) AS copies,
    CASE
        WHEN doc_id IS NULL THEN 'null_id'
        WHEN doc_id NOT IN (SELECT doc_id FROM notes) THEN 'missing_note'
        WHEN doc_id NOT IN (SELECT doc_id FROM notes WHERE regexp_matches(text, '[^\s\v]')) THEN 'no_text'
        WHEN row_id > min(row_id) OVER (PARTITION BY doc_id) THEN 'listed_before'
        ELSE 'ok'
    END AS status
FROM cohort
GROUP BY row_id, doc_id
"""

FINISHED_RANGES_SQL = f"SELECT DISTINCT 'filter' AS stage, range_start, range_end FROM ({LISTING_RANGES_SQL})"

PENDING_RANGES_SQL = f"""
SELECT stage, range_start, range_end, count(*) AS n_rows
FROM (SELECT *, unnest(['filter', 'predict']) AS stage FROM ({LISTING_RANGES_SQL}))
ANTI JOIN batch_log USING (stage, range_start, range_end)
GROUP BY ALL
"""

LEDGER_STATUS_SQL = """
SELECT *,
    CASE
        WHEN range_end IS NULL OR range_end <= range_start THEN 'torn'
        WHEN range_end - range_start <> 10000 OR (range_start - 1) % 10000 <> 0 THEN 'off_grid'
        WHEN NOT EXISTS (SELECT 1 FROM cohort WHERE row_id >= range_start AND row_id < range_end) THEN 'unused'
        ELSE 'ok'
    END AS status
FROM (SELECT stage, range_start, range_end, count(*) AS copies FROM batch_log GROUP BY ALL)
"""
