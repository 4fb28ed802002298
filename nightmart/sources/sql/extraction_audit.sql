-- uses: raw_dates
WITH counted AS (
    SELECT source_tables.*, count(raw_dates.client_id) AS rows_loaded
    FROM source_tables LEFT JOIN raw_dates USING (client_id, table_name, source_category)
    GROUP BY ALL
)
SELECT *, sum(rows_loaded) OVER (PARTITION BY client_id, source_name)::BIGINT AS source_rows_loaded
FROM counted
