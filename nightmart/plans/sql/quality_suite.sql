-- uses: counted_checks
-- uses: expected_marts
-- uses: check_expected_marts
-- uses: check_watermark_divergence
-- uses: check_presentation_alignment
WITH results AS (
    FROM counted_checks
    UNION ALL
    SELECT client_id, check_name, severity, to_json({'built': marts, 'missing': []})::VARCHAR,
        to_json({'expected': marts})::VARCHAR, passed
    FROM check_expected_marts JOIN expected_marts USING (client_id) WHERE stage = 'full'
    UNION ALL
    SELECT client_id, check_name, severity, value::VARCHAR, '{"max_divergence_days":1}', passed
    FROM check_watermark_divergence
    UNION ALL
    SELECT client_id, check_name, severity, value::VARCHAR,
        '{"expected_date":"2021-01-31","max_lag_days":' || threshold || '}', passed
    FROM check_presentation_alignment
)
SELECT *,
    if(bool_or(severity = 'CRITICAL' AND NOT passed) OVER (PARTITION BY client_id),
        'failed', 'success') AS run_status
FROM results
