-- uses: reporting_window
-- uses: web_campaign_totals
WITH ads AS (
    SELECT ad_platform.*, lower(matched_ga4_campaign) AS match_key,
        json_array(client_id, platform, campaign_name) AS campaign
    FROM ad_platform JOIN reporting_window USING (client_id)
    WHERE source_date + shift_days::INTEGER BETWEEN window_start AND window_end
), delivery AS (
    SELECT campaign, client_id, platform, campaign_name,
        coalesce(sum(spend::DECIMAL(24, 6)), 0) AS cost,
        coalesce(sum(clicks), 0)::BIGINT AS clicks,
        coalesce(sum(platform_reported_conversions), 0)::BIGINT AS platform_conversions
    FROM ads GROUP BY ALL
), outcomes AS (
    SELECT campaign, coalesce(sum(ga4_purchases), 0)::BIGINT AS purchases,
        coalesce(sum(ga4_revenue::DECIMAL(24, 6)), 0) AS earned
    FROM (SELECT DISTINCT campaign, client_id, source_date, match_key FROM ads)
    LEFT JOIN web_campaign_totals USING (client_id, source_date, match_key) GROUP BY ALL
), rated AS (
    SELECT client_id, platform, campaign_name, cost::DOUBLE AS spend, clicks, platform_conversions,
        purchases, earned::DOUBLE AS revenue,
        round(((cost * 1_000_000_000)::HUGEINT
            // nullif((purchases * 1_000_000)::HUGEINT, 0))::DECIMAL(30, 0) * 0.001, 2)::DOUBLE
            AS cpa,
        round(((earned * 100_000_000_000)::HUGEINT
            // nullif((cost * 1_000_000)::HUGEINT, 0))::DECIMAL(30, 0) * 0.00001, 4)::DOUBLE
            AS roas
    FROM delivery JOIN outcomes USING (campaign)
)
SELECT *, if(roas IS NULL, NULL, rank() OVER (PARTITION BY client_id ORDER BY roas DESC NULLS LAST))
    AS roas_rank
FROM rated
