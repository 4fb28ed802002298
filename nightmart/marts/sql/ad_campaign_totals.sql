SELECT client_id, source_date, platform, campaign_name, matched_ga4_campaign,
    sum(clicks)::BIGINT AS clicks, sum(impressions)::BIGINT AS impressions,
    sum(spend::DECIMAL(24, 6))::DOUBLE AS spend,
    sum(platform_reported_conversions)::BIGINT AS platform_conversions
FROM ad_platform GROUP BY ALL
