-- uses: quality_suite
-- Each client's checks in one row.
SELECT client_id, run_status, count(*) AS checks_run, count(*) FILTER (NOT passed) AS checks_failed,
    coalesce(string_agg(check_name, ',' ORDER BY check_name) FILTER (NOT passed), '')
        AS failed_checks
FROM quality_suite GROUP BY ALL
