-- uses: matched_campaigns
-- The two counts that reconciliation compares, per ad campaign over all days.
SELECT client_id, platform, campaign_name,
    coalesce(sum(ga4_purchases), 0)::BIGINT AS ga4_purchases,
    sum(platform_conversions)::BIGINT AS platform_conversions
FROM matched_campaigns GROUP BY ALL
