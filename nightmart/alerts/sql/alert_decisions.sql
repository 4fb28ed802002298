-- uses: run_statuses
-- uses: alert_items
SELECT run_id, client_id, status, count(position) > 0 AS should_alert,
    count(position) = 0 AS is_clean, count(position) AS item_count,
    count(*) FILTER (severity = 'CRITICAL') AS critical_count,
    first(check_name ORDER BY position) AS first_check, report_date
FROM run_statuses LEFT JOIN alert_items USING (run_id) GROUP BY ALL
