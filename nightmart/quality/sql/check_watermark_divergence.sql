-- uses: category_dates
WITH reach AS (
    SELECT client_id, min(max_date) AS oldest_date, max(max_date) AS newest_date
    FROM category_dates GROUP BY ALL HAVING count(*) = count(max_date)
)
SELECT client_id, check_name, upper(coalesce(severity, 'WARN')) AS severity, oldest_date,
    newest_date, newest_date - oldest_date AS value, 1::BIGINT AS threshold,
    coalesce(value <= 1, false) AS passed
FROM (SELECT client_id, 'source_watermark_divergence' AS check_name FROM deployments)
LEFT JOIN reach USING (client_id) LEFT JOIN check_settings USING (client_id, check_name)
