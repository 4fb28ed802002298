-- uses: night_state as live_night_state
-- uses: draft_night_state
-- uses: problems_of_drafts
WITH refused AS (
    SELECT client_id, string_agg(DISTINCT problem, ',' ORDER BY problem) AS refusal
    FROM problems_of_drafts SEMI JOIN draft_deployments USING (client_id)
    WHERE is_fatal GROUP BY ALL
    UNION ALL
    SELECT client_id, 'no_settings' FROM deployments ANTI JOIN draft_deployments USING (client_id)
)
SELECT client_id, refusal, marts_stored, window_start, window_spend AS spend,
    reconciliation_flag_count, 'pipeline_execution' AS failed_checks, 'failed' AS run_status,
    true AS issue_alert, coalesce(chat_alerts, false) AS chat_alert
FROM (
    SELECT * REPLACE (coalesce(marts_stored, 0) AS marts_stored)
    FROM refused LEFT JOIN live_night_state USING (client_id)
)
LEFT JOIN draft_deployments USING (client_id)
UNION ALL
SELECT client_id, NULL, marts_stored, window_start, window_spend, reconciliation_flag_count,
    failed_checks, run_status, issue_alerts AND failed_checks != '',
    chat_alerts AND failed_checks != ''
FROM draft_night_state JOIN draft_deployments USING (client_id) ANTI JOIN refused USING (client_id)
