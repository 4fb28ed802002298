-- uses: raw_dates
SELECT client_id, table_name, source_category, max_date,
    if(due > 0, DATE '2021-02-01' - due::INTEGER, NULL) AS pull_from,
    if(due > 0, DATE '2021-01-31', NULL) AS pull_to, due AS days_to_pull
FROM (
    SELECT client_id, table_name, source_category,
        max(source_date) FILTER (source_date < DATE '2021-02-01') AS max_date,
        coalesce(DATE '2021-01-31' - max_date, 92) AS due
    FROM source_tables LEFT JOIN raw_dates USING (client_id, table_name, source_category)
    GROUP BY client_id, table_name, source_category
)
