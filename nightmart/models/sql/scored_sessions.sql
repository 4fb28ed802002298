-- uses: flat_events
-- The columns of purchase_propensity that do not depend on the model.
SELECT client_id, user_pseudo_id, ga_session_id,
    count(*) FILTER (event_name = 'page_view') AS page_views,
    count(*) FILTER (event_name = 'purchase') > 0 AS purchased
FROM flat_events WHERE session IS NOT NULL AND event_timestamp IS NOT NULL
GROUP BY ALL HAVING min(event_timestamp) >= TIMESTAMPTZ '2021-01-04 00:00:00+00'
