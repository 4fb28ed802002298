-- uses: night_state as first_night_state
-- uses: restated_night_state
SELECT client_id, runs::BIGINT AS runs, performance_rows, flagged_rows, total_spend, window_spend,
    failed_checks, run_status
FROM (
    SELECT *, 1 AS runs FROM first_night_state WHERE run_status = 'success'
    UNION ALL
    SELECT *, 2 FROM restated_night_state
    WHERE client_id IN (SELECT client_id FROM first_night_state WHERE run_status = 'failed')
)
