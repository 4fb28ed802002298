WITH traffic AS (
    SELECT DISTINCT client_id, source_date, lower(campaign) AS match_key FROM web_analytics
), ads AS (
    SELECT *, lower(matched_ga4_campaign) AS match_key FROM ad_platform
), explained AS (
    SELECT client_id, platform, spend,
        CASE WHEN match_key IS NULL THEN 'no_key'
            WHEN EXISTS (FROM traffic AS t WHERE t.client_id = a.client_id
                AND t.match_key = a.match_key AND t.source_date = a.source_date) THEN 'matched'
            WHEN EXISTS (FROM traffic AS t WHERE t.client_id = a.client_id
                AND t.match_key = a.match_key) THEN 'no_traffic'
            ELSE 'unknown_key' END AS reason
    FROM ads AS a
), summed AS (
    SELECT client_id, platform, reason, count(*) AS ad_rows,
        coalesce(sum(spend::DECIMAL(24, 6)), 0) AS cost
    FROM explained GROUP BY ALL
)
SELECT client_id, platform, reason, ad_rows, round(cost, 2)::DOUBLE AS spend,
    cost / nullif(sum(cost) OVER (PARTITION BY client_id, platform), 0) AS spend_share
FROM summed
