-- The measures of the three daily tables per client and day, money in decimals.
SELECT client_id, source_date, sum(spend::DECIMAL(24, 6)) AS spend, sum(clicks)::BIGINT AS clicks,
    sum(platform_reported_conversions)::BIGINT AS platform_conversions,
    sum(sessions)::BIGINT AS sessions, sum(purchases)::BIGINT AS purchases,
    sum(purchase_revenue::DECIMAL(24, 6)) AS web_revenue,
    sum(appointments_booked)::BIGINT AS appointments_booked, sum(no_shows)::BIGINT AS no_shows,
    sum(booking_revenue::DECIMAL(24, 6)) AS booking_revenue
FROM (FROM ad_platform UNION ALL BY NAME FROM web_analytics UNION ALL BY NAME FROM booking_system)
GROUP BY ALL
