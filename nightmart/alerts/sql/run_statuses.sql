-- uses: report_objects
-- The status and report date of each run.
SELECT run_id, client_id, if(outcome = 'success' AND object IS NULL, 'missing', outcome) AS status,
    coalesce(nullif(object ->> 'generated_at', '')[:10],
        make_timestamp(epoch_us(finished_at))::DATE::VARCHAR) AS report_date
FROM report_objects
