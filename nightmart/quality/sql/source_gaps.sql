-- uses: raw_dates
WITH seen AS (
    SELECT DISTINCT * FROM raw_dates WHERE source_date <= DATE '2021-01-31'
), listed AS (
    SELECT client_id, table_name, source_category, min(source_date) AS first_day
    FROM source_tables LEFT JOIN seen USING (client_id, table_name, source_category) GROUP BY ALL
), every_day AS (
    SELECT *, unnest(generate_series(first_day, DATE '2021-01-31', INTERVAL 1 DAY))::DATE
        AS source_date
    FROM listed
), missing AS (
    SELECT *, source_date
        - row_number() OVER (PARTITION BY client_id, table_name ORDER BY source_date)::INTEGER
            AS gap
    FROM every_day ANTI JOIN seen USING (client_id, table_name, source_category, source_date)
)
SELECT client_id, table_name, source_category, min(source_date) AS gap_start,
    max(source_date) AS gap_end, count(*) AS missing_days,
    gap_end = DATE '2021-01-31' AS is_trailing
FROM missing GROUP BY client_id, table_name, source_category, gap
UNION ALL
SELECT client_id, table_name, source_category, NULL, NULL, NULL, true
FROM listed WHERE first_day IS NULL
