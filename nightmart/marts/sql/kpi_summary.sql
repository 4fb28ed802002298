-- uses: expected_marts
-- uses: reporting_window
-- uses: daily_performance
-- uses: reconciliation
-- uses: booking_funnel
-- uses: web_days_in_window
WITH paid AS (
    SELECT client_id, sum(spend::DECIMAL(24, 6)) AS cost, sum(clicks)::BIGINT AS clicks,
        sum(impressions)::BIGINT AS impressions,
        sum(platform_conversions)::BIGINT AS platform_conversions
    FROM daily_performance JOIN reporting_window USING (client_id)
    WHERE date BETWEEN window_start AND window_end GROUP BY ALL
), traffic AS (
    SELECT client_id, sum(ga4_sessions)::BIGINT AS ga4_sessions,
        sum(ga4_purchases)::BIGINT AS ga4_purchases,
        sum(ga4_revenue::DECIMAL(24, 6))::DOUBLE AS ga4_revenue
    FROM web_days_in_window GROUP BY ALL
), appointments AS (
    SELECT client_id, sum(appointments_booked) AS booked, sum(no_shows) AS missed
    FROM booking_funnel JOIN reporting_window USING (client_id) JOIN expected_marts
        USING (client_id)
    WHERE date BETWEEN window_start AND window_end AND list_contains(marts, 'booking_funnel')
    GROUP BY ALL
), flagged AS (
    SELECT client_id, count(*) AS flags FROM reconciliation JOIN reporting_window USING (client_id)
    WHERE date BETWEEN window_start AND window_end AND is_flagged GROUP BY ALL
)
SELECT client_id, rolling_window_days, window_start, window_end, cost::DOUBLE AS spend, clicks,
    impressions, ga4_sessions, ga4_purchases, ga4_revenue, platform_conversions,
    round(((cost * 1_000_000_000)::HUGEINT
        // nullif((booked * 1_000_000)::HUGEINT, 0))::DECIMAL(30, 0) * 0.001, 2)::DOUBLE
        AS cost_per_booking,
    round(((missed::DECIMAL(24, 6) * 100_000_000_000)::HUGEINT
        // nullif((booked * 1_000_000)::HUGEINT, 0))::DECIMAL(30, 0) * 0.00001, 4)::DOUBLE
        AS no_show_rate,
    coalesce(flags, 0) AS reconciliation_flag_count
FROM expected_marts JOIN reporting_window USING (client_id)
LEFT JOIN paid USING (client_id) LEFT JOIN traffic USING (client_id)
LEFT JOIN appointments USING (client_id) LEFT JOIN flagged USING (client_id)
WHERE len(marts) > 0
