-- uses: date_spine
-- uses: date_shifts
-- uses: spend_days
-- uses: web_days
-- uses: booking_days
SELECT client_id, source_date + shift_days AS date, coalesce(spend, 0)::DOUBLE AS spend,
    coalesce(ga4_sessions, 0) AS ga4_sessions,
    coalesce(appointments_booked, 0) AS appointments_booked,
    coalesce(appointments_completed, 0) AS appointments_completed,
    coalesce(no_shows, 0) AS no_shows, coalesce(booking_revenue, 0) AS booking_revenue,
    round(((spend * 1_000_000_000)::HUGEINT
        // nullif((appointments_booked * 1_000_000)::HUGEINT, 0))::DECIMAL(30, 0)
            * 0.001, 2)::DOUBLE
        AS cost_per_booking,
    round(((booking_revenue::DECIMAL(24, 6) * 100_000_000_000)::HUGEINT
        // nullif((spend * 1_000_000)::HUGEINT, 0))::DECIMAL(30, 0) * 0.00001, 4)::DOUBLE
        AS revenue_per_spend_dollar
FROM date_spine JOIN date_shifts USING (client_id)
LEFT JOIN spend_days USING (client_id, source_date)
LEFT JOIN web_days USING (client_id, source_date)
LEFT JOIN booking_days USING (client_id, source_date)
