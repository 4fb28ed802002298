SELECT client_id, table_name, count(*) AS ad_rows,
    count(*) FILTER (coalesce(matched_ga4_campaign, '') = '') AS without_key,
    count(*) - count(spend) AS without_spend,
    count(*) FILTER (spend IS NULL AND clicks > 0) AS unpriced_clicks,
    count(*) FILTER (impressions IS NULL AND clicks IS NULL
        AND platform_reported_conversions IS NULL)
        AS without_counts
FROM ad_platform GROUP BY ALL
