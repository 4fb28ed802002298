-- uses: expected_marts
-- uses: reporting_window
-- uses: spend_spikes
WITH counted AS (
    SELECT client_id, 'spend_anomaly' AS check_name,
        count(*) FILTER (is_spike AND (window_end IS NULL
            OR source_date + shift_days::INTEGER BETWEEN window_start AND window_end)) AS value,
        count(*) FILTER (is_spike) AS history_total
    FROM expected_marts JOIN reporting_window USING (client_id)
    LEFT JOIN spend_spikes USING (client_id) WHERE marts <> [] GROUP BY ALL
)
SELECT client_id, check_name, upper(coalesce(severity, 'WARN')) AS severity, value, history_total,
    0::BIGINT AS threshold, value = 0 AS passed
FROM counted LEFT JOIN check_settings USING (client_id, check_name)
