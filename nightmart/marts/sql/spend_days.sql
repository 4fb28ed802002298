-- uses: ad_campaign_totals
-- Spend per client and day, rounded to cents per campaign first.
SELECT client_id, source_date, sum(round(spend::DECIMAL(24, 6), 2)) AS spend
FROM ad_campaign_totals GROUP BY ALL
