-- uses: report_objects
WITH listed AS (
    SELECT run_id,
        list_filter(try_cast(object -> 'checks' AS JSON[]), lambda item: json_type(item) = 'OBJECT')
            AS items
    FROM report_objects
), items AS (
    SELECT run_id, generate_subscripts(items, 1) AS place, unnest(items) AS item FROM listed
), checks AS (
    SELECT run_id, place, item ->> 'check' AS check_name,
        upper(coalesce(item ->> 'severity', 'WARN')) AS severity, item ->> 'value' AS value,
        item ->> 'threshold' AS threshold,
        coalesce((item -> 'passed')::VARCHAR = 'true', false) AS passed
    FROM items
)
SELECT run_id, coalesce(place, 0)::INTEGER AS position, client_id,
    CASE WHEN report IS NULL THEN 'missing' WHEN object IS NULL THEN 'unreadable'
        ELSE object ->> 'pipeline_status' END AS report_status,
    try_cast(object ->> 'generated_at' AS TIMESTAMPTZ) AS generated_at,
    check_name, severity, value, threshold, passed
FROM report_objects LEFT JOIN checks USING (run_id)
