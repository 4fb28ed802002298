-- uses: expected_marts
WITH stages AS (
    SELECT *, 'expected_marts_built' AS check_name, unnest(['partial', 'full']) AS stage,
        unnest([2, 4]) AS written
    FROM expected_marts
)
SELECT client_id, stage, check_name, upper(coalesce(severity, 'CRITICAL')) AS severity,
    coalesce(array_to_string(marts, ','), '') AS expected,
    coalesce(array_to_string(marts[:written], ','), '') AS built,
    coalesce(array_to_string(marts[written + 1:], ','), '') AS missing,
    missing = '' AS passed
FROM stages LEFT JOIN check_settings USING (client_id, check_name)
