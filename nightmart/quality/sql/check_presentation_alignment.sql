-- uses: expected_marts
-- uses: daily_performance
SELECT client_id, check_name, upper(coalesce(severity, 'CRITICAL')) AS severity, value,
    DATE '2021-01-31' - value AS lag_days, coalesce(threshold, 0)::BIGINT AS threshold,
    coalesce(lag_days BETWEEN 0 AND coalesce(threshold, 0), false) AS passed
FROM (SELECT client_id, 'presentation_alignment' AS check_name FROM expected_marts
    WHERE marts <> [])
LEFT JOIN (SELECT client_id, max(date) AS value FROM daily_performance GROUP BY ALL)
    USING (client_id)
LEFT JOIN check_settings USING (client_id, check_name)
