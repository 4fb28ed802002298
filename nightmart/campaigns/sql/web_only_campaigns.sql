WITH claims AS (
    SELECT DISTINCT client_id, source_date, lower(matched_ga4_campaign) AS campaign FROM ad_platform
), unclaimed AS (
    SELECT client_id, campaign, count(DISTINCT source_date) AS days,
        coalesce(sum(sessions), 0)::BIGINT AS sessions,
        coalesce(sum(purchases), 0)::BIGINT AS purchases,
        coalesce(sum(purchase_revenue::DECIMAL(24, 6)), 0)::DOUBLE AS revenue
    FROM (SELECT * REPLACE (lower(campaign) AS campaign) FROM web_analytics)
    ANTI JOIN claims USING (client_id, source_date, campaign) GROUP BY ALL
)
SELECT *, EXISTS (FROM claims AS c WHERE c.client_id = u.client_id AND c.campaign = u.campaign)
    AS ever_advertised
FROM unclaimed AS u
