-- uses: web_days
-- uses: reporting_window
-- uses: expected_marts
SELECT web_days.* REPLACE (ga4_revenue::DOUBLE AS ga4_revenue),
    source_date + shift_days::INTEGER AS date
FROM web_days JOIN reporting_window USING (client_id) JOIN expected_marts USING (client_id)
WHERE list_contains(marts, 'kpi_summary')
    AND date BETWEEN window_start AND window_end
