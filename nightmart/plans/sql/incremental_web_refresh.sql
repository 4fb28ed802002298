-- uses: extract_web_analytics
-- uses: flat_events
WITH arrivals AS (
    SELECT client_id, source_date, max(exported_at) AS arrived FROM flat_events GROUP BY ALL
)
SELECT totals.*,
    CASE WHEN arrived <= TIMESTAMPTZ '2021-01-29 07:00:00+00' THEN 0
        WHEN arrived <= TIMESTAMPTZ '2021-01-30 07:00:00+00' THEN 1
        WHEN arrived <= TIMESTAMPTZ '2021-01-31 07:00:00+00' THEN 2
        ELSE 3 END AS last_load
FROM extract_web_analytics AS totals JOIN arrivals USING (client_id, source_date)
