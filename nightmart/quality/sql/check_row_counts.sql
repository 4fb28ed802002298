-- uses: build_marts
SELECT client_id, check_name, upper(coalesce(severity, 'CRITICAL')) AS severity, row_count AS value,
    coalesce(threshold, 1)::BIGINT AS threshold, row_count >= coalesce(threshold, 1) AS passed
FROM (SELECT *, mart || '_row_count' AS check_name FROM build_marts WHERE status = 'built')
LEFT JOIN check_settings USING (client_id, check_name)
