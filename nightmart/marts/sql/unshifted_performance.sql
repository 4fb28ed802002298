-- uses: matched_campaigns
-- The performance mart in observed days. DuckDB divides decimals as doubles, so here and elsewhere
-- a rounded ratio is divided in integers to one digit more than it keeps.
SELECT client_id, source_date AS date, platform, campaign_name AS campaign,
    round(cost, 2)::DOUBLE AS spend, clicks, impressions,
    coalesce(ga4_sessions, 0) AS ga4_sessions, coalesce(ga4_purchases, 0) AS ga4_purchases,
    round(coalesce(earned, 0), 2)::DOUBLE AS ga4_revenue, platform_conversions,
    round(((cost * 1_000_000_000)::HUGEINT
        // nullif((ga4_purchases * 1_000_000)::HUGEINT, 0))::DECIMAL(30, 0) * 0.001, 2)::DOUBLE
        AS cpa,
    round(((earned * 100_000_000_000)::HUGEINT
        // nullif((cost * 1_000_000)::HUGEINT, 0))::DECIMAL(30, 0) * 0.00001, 4)::DOUBLE
        AS roas
FROM (
    SELECT *, spend::DECIMAL(24, 6) AS cost, ga4_revenue::DECIMAL(24, 6) AS earned
    FROM matched_campaigns
)
