-- uses: flat_events
SELECT client_id, event_name, count(*) AS events, count(ga_session_id) AS with_session_id,
    count(page_location) AS with_page, coalesce(sum(engagement_msec), 0)::BIGINT AS engagement_msec
FROM flat_events GROUP BY ALL
