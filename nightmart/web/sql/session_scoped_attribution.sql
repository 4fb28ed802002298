-- uses: flat_events
WITH starts AS (
    SELECT client_id, session,
        first(lower(session_campaign) ORDER BY event_timestamp NULLS LAST, lower(session_campaign))
            AS label
    FROM flat_events WHERE event_name = 'session_start' AND session IS NOT NULL GROUP BY ALL
), purchases AS (
    SELECT client_id, lower(campaign) AS first_label, coalesce(label, '(not set)') AS label, revenue
    FROM flat_events LEFT JOIN starts USING (client_id, session) WHERE event_name = 'purchase'
), credits AS (
    SELECT client_id, first_label AS campaign, revenue, true AS first_user FROM purchases
    UNION ALL SELECT client_id, label, revenue, false FROM purchases
)
SELECT client_id, campaign,
    count(*) FILTER (first_user) AS first_user_purchases,
    coalesce(sum(revenue) FILTER (first_user), 0)::DOUBLE AS first_user_revenue,
    count(*) FILTER (NOT first_user) AS session_purchases,
    coalesce(sum(revenue) FILTER (NOT first_user), 0)::DOUBLE AS session_revenue
FROM credits GROUP BY ALL
