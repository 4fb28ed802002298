-- uses: matched_campaigns
SELECT client_id, source_date AS date, platform,
    coalesce(sum(ga4_purchases), 0)::BIGINT AS ga4_purchases,
    sum(platform_conversions)::BIGINT AS platform_conversions
FROM matched_campaigns GROUP BY ALL
