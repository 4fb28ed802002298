-- uses: check_tallies
-- uses: build_marts
-- uses: reconciliation
-- uses: kpi_summary
-- What a build and its checks leave behind for each client.
WITH stored AS (
    SELECT client_id, count(*) FILTER (status = 'built') AS marts_stored,
        coalesce(max(row_count) FILTER (mart = 'daily_performance'), 0) AS performance_rows,
        max(spend) FILTER (mart = 'daily_performance') AS total_spend
    FROM build_marts GROUP BY ALL
), flags AS (
    SELECT client_id, count(*) AS flagged FROM reconciliation WHERE is_flagged GROUP BY ALL
)
SELECT stored.*, if(marts_stored > 0, coalesce(flagged, 0), 0) AS flagged_rows, window_start,
    spend AS window_spend, reconciliation_flag_count, failed_checks, run_status
FROM stored JOIN check_tallies USING (client_id)
LEFT JOIN flags USING (client_id) LEFT JOIN kpi_summary USING (client_id)
