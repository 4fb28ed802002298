-- uses: run_statuses
-- uses: read_quality_reports
-- What each run's alert lists, ordered by position.
WITH failed AS (
    SELECT run_id, position, check_name, severity, value, threshold
    FROM read_quality_reports WHERE NOT passed
)
FROM failed
UNION ALL
SELECT run_id, 0, 'pipeline_execution', 'CRITICAL', 'Pipeline step exited nonzero.',
    'successful pipeline execution'
FROM run_statuses ANTI JOIN (FROM failed WHERE check_name = 'pipeline_execution') USING (run_id)
WHERE status <> 'success'
