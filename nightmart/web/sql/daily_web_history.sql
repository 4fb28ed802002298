-- uses: flat_events
SELECT client_id, source_date, source_date AS date, source, medium, campaign,
    count(DISTINCT session) AS sessions,
    count(DISTINCT user_pseudo_id) AS users,
    count(DISTINCT user_pseudo_id) FILTER (event_name = 'first_visit') AS new_users,
    count(DISTINCT session) FILTER (event_name = 'user_engagement') AS engaged_sessions,
    count(*) FILTER (event_name = 'purchase') AS purchases,
    round(coalesce(sum(revenue), 0), 2)::DOUBLE AS purchase_revenue
FROM flat_events
WHERE source_date IS NOT NULL
GROUP BY client_id, source_date, source, medium, campaign
