-- uses: check_tallies
-- uses: reporting_window
-- uses: extraction_audit
-- uses: category_dates
-- uses: check_spend_anomaly
-- uses: check_reconciliation_flags
WITH sources AS (
    SELECT client_id, count(DISTINCT source_name) AS source_count, sum(rows_loaded) AS rows_loaded
    FROM extraction_audit GROUP BY ALL
), reach AS (
    SELECT client_id, max(max_date) FILTER (source_category = 'web_analytics') AS web_max_date,
        max(max_date) FILTER (source_category = 'ad_platform') AS ad_max_date,
        max(max_date) FILTER (source_category = 'booking_system') AS booking_max_date
    FROM category_dates GROUP BY ALL
)
SELECT client_id, TIMESTAMPTZ '2021-02-01 07:00:00+00' AS generated_at, run_status AS report_status,
    checks_run, checks_failed, window_start, window_end, coalesce(source_count, 0) AS source_count,
    coalesce(rows_loaded, 0)::BIGINT AS rows_loaded, web_max_date, ad_max_date, booking_max_date,
    spikes.history_total AS history_spikes, flags.history_total AS history_flags
FROM check_tallies JOIN reporting_window USING (client_id)
LEFT JOIN sources USING (client_id) LEFT JOIN reach USING (client_id)
LEFT JOIN check_spend_anomaly AS spikes USING (client_id)
LEFT JOIN check_reconciliation_flags AS flags USING (client_id)
