WITH stored AS (
    SELECT 'web_events' AS stored_table, client_id FROM web_events
    UNION ALL SELECT 'web_analytics', client_id FROM web_analytics
    UNION ALL SELECT 'ad_platform', client_id FROM ad_platform
    UNION ALL SELECT 'booking_system', client_id FROM booking_system
    UNION ALL SELECT 'ad_restatements', client_id FROM ad_restatements
    UNION ALL SELECT 'feed_records', client_id FROM feed_records
    UNION ALL SELECT 'run_reports', client_id FROM run_reports
    UNION ALL SELECT 'alert_issues', client_id FROM alert_issues
)
SELECT stored_table, client_id, count(deployments.client_id) AS rows_kept,
    count(*) - rows_kept AS rows_archived
FROM stored LEFT JOIN deployments USING (client_id) GROUP BY stored_table, client_id
