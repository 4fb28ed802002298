-- uses: flat_events
-- The sessions that reading text ids too would count, less those that are counted now.
SELECT client_id, count(*) FILTER (ga_session_id IS NULL) AS without_id,
    count(from_text) AS sent_as_text,
    count(DISTINCT user_pseudo_id || ' ' || coalesce(ga_session_id, from_text))
        - count(DISTINCT user_pseudo_id || ' ' || ga_session_id) AS sessions_lost
FROM (
    SELECT *, if(ga_session_id IS NULL, try_cast(session_text AS BIGINT), NULL) AS from_text
    FROM flat_events
)
GROUP BY ALL
