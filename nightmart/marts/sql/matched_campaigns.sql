-- uses: ad_campaign_totals
-- uses: web_campaign_totals
SELECT *
FROM (SELECT *, lower(matched_ga4_campaign) AS match_key FROM ad_campaign_totals)
LEFT JOIN web_campaign_totals USING (client_id, source_date, match_key)
