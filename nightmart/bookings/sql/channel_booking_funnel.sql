WITH web AS (
    SELECT client_id, source_date, source || ' / ' || medium AS channel, sessions FROM web_analytics
), bookings AS (
    SELECT *, acquisition_channel AS channel, booking_revenue::DECIMAL(24, 6) AS earned,
        NOT EXISTS (FROM web WHERE web.client_id = b.client_id AND web.source_date = b.source_date
            AND web.channel = b.acquisition_channel) AS untraced
    FROM booking_system AS b
)
SELECT client_id, channel, coalesce(sum(sessions), 0)::BIGINT AS sessions,
    coalesce(sum(appointments_booked), 0)::BIGINT AS appointments_booked,
    coalesce(sum(appointments_completed), 0)::BIGINT AS appointments_completed,
    coalesce(sum(earned), 0)::DOUBLE AS booking_revenue,
    coalesce(sum(appointments_booked) FILTER (untraced), 0)::BIGINT AS untraced_booked,
    coalesce(sum(earned) FILTER (untraced), 0)::DOUBLE AS untraced_revenue,
    coalesce(sum(appointments_booked), 0) / nullif(sum(sessions), 0) AS bookings_per_session
FROM (FROM web UNION ALL BY NAME FROM bookings) GROUP BY ALL
