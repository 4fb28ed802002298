-- uses: flat_events
SELECT client_id, user_pseudo_id, ga_session_id,
    min(event_timestamp) AS started_at,
    max(event_timestamp) AS ended_at,
    count(*) AS events,
    count(*) FILTER (event_name = 'page_view') AS page_views,
    count(*) FILTER (event_name = 'purchase') AS purchases,
    count(*) FILTER (event_name = 'user_engagement') > 0 AS is_engaged,
    coalesce(sum(revenue), 0)::DOUBLE AS revenue,
    first(page ORDER BY event_timestamp, page)
        FILTER (event_timestamp IS NOT NULL AND page IS NOT NULL) AS landing_page
FROM (SELECT *, regexp_extract(page_location, '^[^?#]*') AS page FROM flat_events)
WHERE session IS NOT NULL
GROUP BY ALL
