-- uses: matched_campaigns
WITH shared AS (
    SELECT client_id, source_date, match_key, count(*) AS ads,
        count(DISTINCT [platform]) AS platforms, coalesce(max(ga4_purchases), 0) AS web_purchases,
        coalesce(max(ga4_revenue), 0) AS web_revenue
    FROM matched_campaigns WHERE source_date IS NOT NULL AND match_key IS NOT NULL GROUP BY ALL
)
SELECT *, web_purchases * (ads - 1) AS overcounted_purchases,
    web_revenue * (ads - 1) AS overcounted_revenue,
    web_purchases * (ads - platforms) AS baseline_overcount
FROM shared WHERE ads > 1
