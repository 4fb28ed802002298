-- uses: expected_marts
-- uses: daily_performance
-- uses: reconciliation
-- uses: booking_funnel
-- uses: kpi_summary
WITH mart_rows AS (
    SELECT client_id, 'daily_performance' AS mart, date AS first, date AS last, spend
    FROM daily_performance
    UNION ALL SELECT client_id, 'reconciliation', date, date, NULL FROM reconciliation
    UNION ALL SELECT client_id, 'booking_funnel', date, date, spend FROM booking_funnel
    UNION ALL SELECT client_id, 'kpi_summary', window_start, window_end, spend FROM kpi_summary
), built AS (
    SELECT client_id, mart, 'built' AS status, count(mart_rows.mart) AS row_count,
        min(first) AS first_date, max(last) AS last_date,
        sum(spend::DECIMAL(24, 6))::DOUBLE AS spend
    FROM (SELECT client_id, unnest(marts) AS mart FROM expected_marts)
    LEFT JOIN mart_rows USING (client_id, mart) GROUP BY ALL
)
SELECT * REPLACE (coalesce(status, 'skipped') AS status)
FROM (
    SELECT client_id,
        unnest(['daily_performance', 'reconciliation', 'booking_funnel', 'kpi_summary']) AS mart
    FROM deployments
)
LEFT JOIN built USING (client_id, mart)
