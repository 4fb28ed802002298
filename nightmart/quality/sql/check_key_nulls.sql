-- uses: expected_marts
-- uses: daily_performance
-- uses: reconciliation
-- uses: booking_funnel
WITH lacking AS (
    SELECT client_id, 'daily_performance' AS mart FROM daily_performance
    WHERE date IS NULL OR platform IS NULL OR campaign IS NULL
    UNION ALL
    SELECT client_id, 'reconciliation' FROM reconciliation WHERE date IS NULL OR platform IS NULL
    UNION ALL
    SELECT client_id, 'booking_funnel' FROM booking_funnel WHERE date IS NULL
), counted AS (
    SELECT client_id, mart || '_nulls' AS check_name, count(lacking.mart) AS value
    FROM (SELECT client_id, unnest(marts) AS mart FROM expected_marts)
    LEFT JOIN lacking USING (client_id, mart) WHERE mart <> 'kpi_summary' GROUP BY ALL
)
SELECT client_id, check_name, upper(coalesce(severity, 'CRITICAL')) AS severity, value,
    0::BIGINT AS threshold, value = 0 AS passed
FROM counted LEFT JOIN check_settings USING (client_id, check_name)
