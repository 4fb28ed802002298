WITH clients AS (
    SELECT *, trim(dataset_prefix, e' \t\n\r\f' || chr(11)) AS prefix FROM deployments
), tables AS (
    SELECT *, trim(source_name, e' \t\n\r\f' || chr(11)) AS source FROM source_tables
)
SELECT client_id, 'blank_name' AS problem, dataset_prefix AS subject, true AS is_fatal FROM clients
WHERE regexp_full_match(display_name, '[[:space:]]*')
UNION ALL
SELECT client_id, 'blank_prefix', dataset_prefix, true FROM clients WHERE prefix = ''
UNION ALL
SELECT client_id, 'shared_prefix', dataset_prefix, false FROM clients WHERE prefix != ''
QUALIFY count(*) OVER (PARTITION BY prefix) > 1
UNION ALL
SELECT client_id, 'empty_window', dataset_prefix, true FROM clients WHERE rolling_window_days < 1
UNION ALL
SELECT client_id, 'negative_tolerance', dataset_prefix, false FROM clients
WHERE reconciliation_threshold_pct < 0
UNION ALL
SELECT client_id, 'blank_source', table_name, true FROM tables WHERE source = ''
UNION ALL
SELECT client_id, 'duplicate_source', source, true FROM tables WHERE source != ''
GROUP BY client_id, source HAVING count(DISTINCT source_category) > 1
UNION ALL
SELECT client_id, 'unknown_category', table_name, true FROM tables
WHERE source_category NOT IN ('web_analytics', 'ad_platform', 'booking_system')
UNION ALL
SELECT client_id, 'unknown_check', check_name, false FROM check_settings
WHERE NOT regexp_full_match(check_name,
    '(daily_performance|reconciliation|booking_funnel)_(row_count|nulls)|kpi_summary_row_count'
    || '|expected_marts_built|source_watermark_divergence|presentation_alignment'
    || '|spend_anomaly|reconciliation_flag_count')
UNION ALL
SELECT client_id, 'unknown_severity', check_name, true FROM check_settings
WHERE NOT regexp_full_match(upper(severity), '[[:space:]]*(CRITICAL|WARN)[[:space:]]*')
UNION ALL
SELECT client_id, 'negative_threshold', check_name, false FROM check_settings WHERE threshold < 0
UNION ALL
SELECT client_id, 'no_sources', client_id, true FROM clients ANTI JOIN tables USING (client_id)
UNION ALL
SELECT client_id, 'not_deployed', client_id, false
FROM (SELECT client_id FROM tables UNION SELECT client_id FROM check_settings)
ANTI JOIN clients USING (client_id)
