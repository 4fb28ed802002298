WITH RECURSIVE ads AS (
    SELECT client_id, json_array(platform, campaign_name) AS campaign,
        nullif(lower(matched_ga4_campaign), '') AS match_key, spend
    FROM ad_platform
), keyed AS (
    SELECT DISTINCT client_id, campaign, match_key FROM ads WHERE match_key IS NOT NULL
), links AS (
    SELECT DISTINCT client_id, a.match_key AS relative, b.match_key AS further
    FROM keyed AS a JOIN keyed AS b USING (client_id, campaign)
), relatives AS (
    SELECT client_id, match_key, match_key AS relative FROM keyed
    UNION
    SELECT client_id, match_key, further FROM relatives JOIN links USING (client_id, relative)
), families AS (
    SELECT client_id, match_key, min(relative) AS family_key FROM relatives GROUP BY ALL
), costs AS (
    SELECT client_id, family_key, count(DISTINCT campaign) AS campaigns,
        coalesce(sum(spend::DECIMAL(24, 6)), 0)::DOUBLE AS spend
    FROM (
        SELECT DISTINCT client_id, campaign, family_key
        FROM keyed JOIN families USING (client_id, match_key)
    )
    JOIN ads USING (client_id, campaign) GROUP BY ALL
), outcomes AS (
    SELECT client_id, family_key, count(DISTINCT match_key) AS match_keys,
        coalesce(sum(purchases), 0)::BIGINT AS purchases,
        coalesce(sum(purchase_revenue::DECIMAL(24, 6)), 0)::DOUBLE AS revenue
    FROM families
    LEFT JOIN (SELECT *, lower(campaign) AS match_key FROM web_analytics)
        USING (client_id, match_key)
    GROUP BY ALL
)
SELECT client_id, family_key, campaigns, match_keys, spend, purchases, revenue
FROM costs JOIN outcomes USING (client_id, family_key)
