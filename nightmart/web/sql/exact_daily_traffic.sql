-- uses: flat_events
-- The true counts that approx_web_analytics estimates.
SELECT client_id, source_date, medium, count(*) AS events,
    count(*) FILTER (event_name = 'purchase') AS purchases,
    count(DISTINCT user_pseudo_id) AS users, count(DISTINCT session) AS sessions
FROM flat_events WHERE source_date IS NOT NULL GROUP BY ALL
