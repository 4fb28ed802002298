WITH levels AS (
    SELECT CASE grouping(client_id, platform, month) WHEN 0 THEN 'month' WHEN 1 THEN 'platform'
            WHEN 3 THEN 'client' ELSE 'all' END AS level,
        client_id, platform, month,
        coalesce(sum(spend::DECIMAL(24, 6)), 0)::DOUBLE AS spend,
        coalesce(sum(clicks), 0)::BIGINT AS clicks,
        coalesce(sum(impressions), 0)::BIGINT AS impressions,
        coalesce(sum(platform_reported_conversions), 0)::BIGINT AS platform_conversions,
        count(DISTINCT campaign) FILTER (campaign_name IS NOT NULL) AS campaigns
    FROM (
        SELECT *, date_trunc('month', source_date)::DATE AS month,
            [client_id, platform, campaign_name] AS campaign
        FROM ad_platform
    )
    GROUP BY ROLLUP (client_id, platform, month)
)
SELECT *, spend / nullif(clicks, 0) AS cost_per_click, clicks / nullif(impressions, 0) AS click_rate
FROM levels
