-- uses: raw_dates
WITH sources AS (
    SELECT client_id, source_name, source_category, max(source_date) AS max_date
    FROM source_tables LEFT JOIN raw_dates USING (client_id, table_name, source_category)
    GROUP BY ALL
)
SELECT *, max(max_date) OVER (PARTITION BY client_id, source_category) AS category_max_date,
    category_max_date - max_date AS days_behind
FROM sources
