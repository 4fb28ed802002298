-- uses: counted_checks
-- uses: check_presentation_alignment
WITH results AS (
    FROM counted_checks
    UNION ALL
    SELECT client_id, check_name, severity, value::VARCHAR,
        '{"expected_date":"2021-02-01","max_lag_days":' || threshold || '}',
        coalesce(DATE '2021-02-01' - value BETWEEN 0 AND threshold, false)
    FROM check_presentation_alignment
)
SELECT *,
    if(bool_or(severity = 'CRITICAL' AND NOT passed) OVER (PARTITION BY client_id),
        'failed', 'success') AS run_status
FROM results
