SELECT client_id, coalesce(nullif(source, ''), '(direct)') AS source,
    coalesce(nullif(medium, ''), '(none)') AS medium,
    coalesce(nullif(campaign, ''), '(not set)') AS campaign,
    coalesce(sum(sessions), 0)::BIGINT AS sessions, coalesce(sum(purchases), 0)::BIGINT AS purchases
FROM web_analytics GROUP BY ALL
