-- uses: flat_events
WITH purchases AS (
    SELECT *, transaction_id IS NOT NULL AND row_number() OVER (
        PARTITION BY client_id, transaction_id
        ORDER BY event_timestamp NULLS LAST, source_date NULLS LAST, revenue NULLS LAST
    ) > 1 AS is_duplicate
    FROM flat_events WHERE event_name = 'purchase'
)
SELECT client_id, source_date, count(*) AS purchases,
    count(*) FILTER (is_duplicate) AS duplicates,
    count(*) FILTER (transaction_id IS NULL) AS unidentified,
    coalesce(sum(revenue), 0)::DOUBLE AS revenue,
    coalesce(sum(revenue) FILTER (is_duplicate), 0)::DOUBLE AS duplicate_revenue
FROM purchases GROUP BY ALL
