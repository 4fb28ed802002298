-- uses: expected_marts
-- uses: reporting_window
-- uses: reconciliation
WITH counted AS (
    SELECT client_id, 'reconciliation_flag_count' AS check_name,
        count(*) FILTER (
            is_flagged AND (window_end IS NULL OR date BETWEEN window_start AND window_end)
        ) AS value,
        count(*) FILTER (is_flagged) AS history_total
    FROM expected_marts JOIN reporting_window USING (client_id)
    LEFT JOIN reconciliation USING (client_id) WHERE marts <> [] GROUP BY ALL
)
SELECT client_id, check_name, upper(coalesce(severity, 'WARN')) AS severity, value, history_total,
    coalesce(threshold, 0)::BIGINT AS threshold, value <= coalesce(threshold, 0) AS passed
FROM counted LEFT JOIN check_settings USING (client_id, check_name)
