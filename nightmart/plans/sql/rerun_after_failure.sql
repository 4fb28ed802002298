-- uses: check_tallies
-- uses: build_marts
WITH stored AS (
    SELECT client_id, count(*) FILTER (status = 'built') AS marts,
        coalesce(max(row_count) FILTER (mart = 'daily_performance'), 0) AS performance_rows
    FROM build_marts GROUP BY ALL
)
SELECT client_id, 1 AS attempt, least(marts, 1) AS marts_stored, performance_rows,
    'failed' AS run_status, 1::BIGINT AS checks_run, 1::BIGINT AS checks_failed,
    'stopped' AS error_message
FROM stored
UNION ALL
SELECT client_id, 2, marts, performance_rows, run_status, checks_run, checks_failed, NULL
FROM stored JOIN check_tallies USING (client_id)
