SELECT client_id, platform,
    CASE WHEN spend < 0 THEN 'credit'
        WHEN clicks > impressions THEN 'clicks_exceed_impressions'
        WHEN platform_reported_conversions > clicks THEN 'conversions_exceed_clicks'
        WHEN spend > 0 AND clicks = 0 THEN 'spend_without_clicks'
        WHEN spend = 0 AND clicks > 0 THEN 'free_clicks'
        WHEN spend = 0 THEN 'idle'
        ELSE 'ordinary' END AS condition,
    count(*) AS ad_rows, sum(spend::DECIMAL(24, 6))::DOUBLE AS spend
FROM ad_platform GROUP BY ALL
