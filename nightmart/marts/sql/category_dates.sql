-- uses: raw_dates
-- The latest day of each category that a client lists.
SELECT client_id, source_category, max(source_date) AS max_date
FROM (SELECT DISTINCT client_id, source_category FROM source_tables)
LEFT JOIN raw_dates USING (client_id, source_category)
GROUP BY ALL
