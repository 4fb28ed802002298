-- All web traffic per client and day, with revenue in cents.
SELECT client_id, source_date, sum(sessions)::BIGINT AS ga4_sessions,
    sum(purchases)::BIGINT AS ga4_purchases,
    round(sum(purchase_revenue::DECIMAL(24, 6)), 2) AS ga4_revenue
FROM web_analytics GROUP BY ALL
