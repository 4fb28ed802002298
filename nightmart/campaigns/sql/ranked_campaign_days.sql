-- uses: campaign_ranking
WITH chosen AS (
    SELECT client_id, campaign, campaign_rank FROM campaign_ranking
    QUALIFY if(count(*) OVER (PARTITION BY client_id) >= 6,
        campaign_rank BETWEEN 3 AND 6, campaign_rank <= 4)
)
SELECT client_id, campaign, source_date, campaign_rank,
    coalesce(sum(purchases), 0)::BIGINT AS purchases, coalesce(sum(sessions), 0)::BIGINT AS sessions
FROM web_analytics JOIN chosen USING (client_id, campaign) GROUP BY ALL
