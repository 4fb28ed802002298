SELECT client_id, source_date, lower(campaign) AS match_key,
    sum(sessions)::BIGINT AS ga4_sessions, sum(purchases)::BIGINT AS ga4_purchases,
    sum(purchase_revenue::DECIMAL(24, 6))::DOUBLE AS ga4_revenue
FROM web_analytics WHERE source_date IS NOT NULL AND campaign IS NOT NULL GROUP BY ALL
