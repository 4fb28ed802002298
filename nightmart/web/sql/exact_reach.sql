-- uses: flat_events
-- The true counts that rolling_reach estimates.
WITH seen AS (FROM flat_events WHERE source_date IS NOT NULL AND user_pseudo_id IS NOT NULL)
SELECT client_id, window_end, count(DISTINCT source_date) AS days_with_data, count(*) AS events,
    count(DISTINCT user_pseudo_id) AS visitors
FROM (SELECT DISTINCT client_id, source_date AS window_end FROM seen) JOIN seen USING (client_id)
WHERE window_end - source_date BETWEEN 0 AND 27
GROUP BY ALL
