-- uses: exact_activity
WITH aged AS (
    SELECT ends.source_date AS window_end, past.*, ends.source_date - past.source_date AS age,
        coalesce(rolling_window_days, 28) AS length, age < length AS is_current,
        age >= length AND age < 2 * length::BIGINT AS is_previous
    FROM exact_activity AS ends
    JOIN exact_activity AS past
        ON past.client_id = ends.client_id AND past.source_date <= ends.source_date
    LEFT JOIN deployments ON deployments.client_id = ends.client_id
), summed AS (
    SELECT client_id, window_end, count(*) FILTER (is_current) AS days_with_data,
        coalesce(sum(spend) FILTER (is_current), 0) AS cost,
        coalesce(sum(clicks) FILTER (is_current), 0)::BIGINT AS clicks,
        coalesce(sum(platform_conversions) FILTER (is_current), 0)::BIGINT AS platform_conversions,
        coalesce(sum(sessions) FILTER (is_current), 0)::BIGINT AS sessions,
        coalesce(sum(purchases) FILTER (is_current), 0)::BIGINT AS purchases,
        coalesce(sum(web_revenue) FILTER (is_current), 0)::DOUBLE AS web_revenue,
        coalesce(sum(appointments_booked) FILTER (is_current), 0)::BIGINT AS booked,
        coalesce(sum(no_shows) FILTER (is_current), 0)::BIGINT AS no_shows,
        coalesce(sum(spend) FILTER (is_previous), 0)::DOUBLE AS previous_spend,
        coalesce(sum(appointments_booked) FILTER (is_previous), 0)::BIGINT AS previous_booked
    FROM aged GROUP BY ALL
)
SELECT client_id, window_end, days_with_data, cost::DOUBLE AS spend, clicks, platform_conversions,
    sessions, purchases, web_revenue, booked AS appointments_booked, no_shows,
    round(((cost * 1_000_000_000)::HUGEINT
        // nullif((booked * 1_000_000)::HUGEINT, 0))::DECIMAL(30, 0) * 0.001, 2)::DOUBLE
        AS cost_per_booking,
    round(((no_shows::DECIMAL(24, 6) * 100_000_000_000)::HUGEINT
        // nullif((booked * 1_000_000)::HUGEINT, 0))::DECIMAL(30, 0) * 0.00001, 4)::DOUBLE
        AS no_show_rate,
    previous_spend, previous_booked
FROM summed
