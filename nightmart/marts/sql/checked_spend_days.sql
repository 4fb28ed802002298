-- uses: spend_days
-- uses: reporting_window
-- uses: expected_marts
SELECT client_id, source_date + shift_days::INTEGER AS date, spend::DOUBLE AS spend
FROM spend_days JOIN reporting_window USING (client_id) JOIN expected_marts USING (client_id)
WHERE list_contains(marts, 'daily_performance')
    AND (window_end IS NULL OR date BETWEEN window_start AND window_end)
