-- uses: report_objects
WITH extractions AS (
    SELECT run_id, client_id, finished_at,
        unnest(try_cast(object -> 'metadata' -> 'extractions' AS JSON[])) AS extraction
    FROM report_objects
), entries AS (
    SELECT *, unnest(try_cast(extraction -> 'tables' AS JSON[])) AS entry FROM extractions
), loads AS (
    SELECT run_id, entry ->> 'table_fqn' AS table_fqn, client_id, finished_at,
        sum((entry ->> 'rows_loaded')::BIGINT)::BIGINT AS rows_loaded
    FROM entries
    WHERE table_fqn IS NOT NULL AND json_type(entry, 'rows_loaded') IN ('BIGINT', 'UBIGINT')
    GROUP BY ALL
), compared AS (
    SELECT *, lag(run_id) OVER runs AS previous_run_id, lag(rows_loaded) OVER runs AS previous_rows
    FROM loads WINDOW runs AS (PARTITION BY client_id, table_fqn ORDER BY finished_at, run_id)
)
SELECT *, (previous_rows - rows_loaded) / previous_rows AS drop_share
FROM compared WHERE previous_rows > 0 AND rows_loaded < previous_rows / 2
