WITH summed AS (
    SELECT client_id, service_category,
        coalesce(sum(appointments_booked), 0)::BIGINT AS booked,
        coalesce(sum(appointments_completed), 0)::BIGINT AS completed,
        coalesce(sum(no_shows), 0)::BIGINT AS no_shows,
        coalesce(sum(booking_revenue::DECIMAL(24, 6)), 0) AS earned
    FROM booking_system GROUP BY ALL
), rated AS (
    SELECT client_id, service_category, booked AS appointments_booked,
        completed AS appointments_completed, no_shows, earned::DOUBLE AS booking_revenue,
        round(((no_shows::DECIMAL(24, 6) * 100_000_000_000)::HUGEINT
            // nullif((booked * 1_000_000)::HUGEINT, 0))::DECIMAL(30, 0) * 0.00001, 4)::DOUBLE
            AS no_show_rate,
        round(((no_shows * earned * 1_000_000_000)::HUGEINT
            // nullif((completed * 1_000_000)::HUGEINT, 0))::DECIMAL(30, 0) * 0.001, 2)::DOUBLE
            AS lost_revenue
    FROM summed
)
SELECT *, count(no_show_rate) OVER service AS peers, median(no_show_rate) OVER service
    AS peer_median,
    if(no_show_rate IS NULL, NULL, rank() OVER (service ORDER BY no_show_rate NULLS LAST))
        AS peer_rank
FROM rated WINDOW service AS (PARTITION BY service_category)
