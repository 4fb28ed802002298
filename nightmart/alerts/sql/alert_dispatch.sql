-- uses: latest_decisions
WITH latest AS (
    SELECT client_id, run_id, should_alert, 'Pipeline alert — ' || client_id AS stable
    FROM latest_decisions WHERE issue_alerts
), matches AS (
    SELECT *, first(issue_number) OVER (
        PARTITION BY client_id ORDER BY title = stable DESC, issue_number DESC) AS kept
    FROM alert_issues JOIN latest USING (client_id)
    WHERE issue_state = 'open' AND (title = stable OR starts_with(title, stable || ' — '))
)
SELECT client_id, issue_number, title, issue_state, 'none' AS action, NULL::BIGINT AS superseded_by,
    NULL::BIGINT AS run_id
FROM alert_issues ANTI JOIN matches USING (issue_number)
UNION ALL
SELECT client_id, issue_number, stable, 'open', 'updated', NULL, run_id
FROM matches WHERE should_alert AND issue_number = kept
UNION ALL
SELECT client_id, issue_number, title, 'closed', 'superseded', kept, run_id
FROM matches WHERE should_alert AND issue_number <> kept
UNION ALL
SELECT client_id, issue_number, title, 'closed', 'resolved', NULL, run_id
FROM matches WHERE NOT should_alert
UNION ALL
SELECT client_id, NULL, stable, 'open', 'created', NULL, run_id
FROM latest ANTI JOIN matches USING (client_id) WHERE should_alert
