-- All named web campaigns of each client, ranked by purchases and then by name.
SELECT client_id,
    row_number() OVER (PARTITION BY client_id ORDER BY purchases DESC, campaign)::INTEGER
        AS campaign_rank,
    campaign, purchases, sessions
FROM (
    SELECT client_id, campaign, coalesce(sum(purchases), 0)::BIGINT AS purchases,
        coalesce(sum(sessions), 0)::BIGINT AS sessions
    FROM web_analytics WHERE campaign IS NOT NULL GROUP BY ALL
)
