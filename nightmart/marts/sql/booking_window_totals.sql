-- uses: booking_days
-- uses: reporting_window
-- uses: expected_marts
SELECT w.client_id, window_start, window_end,
    sum(appointments_booked)::BIGINT AS appointments_booked,
    sum(appointments_completed)::BIGINT AS appointments_completed,
    sum(no_shows)::BIGINT AS no_shows,
    sum(booking_revenue::DECIMAL(24, 6))::DOUBLE AS booking_revenue
FROM reporting_window AS w LEFT JOIN booking_days AS b ON b.client_id = w.client_id
    AND source_date + shift_days::INTEGER BETWEEN window_start AND window_end
WHERE w.client_id IN (
    SELECT client_id FROM expected_marts WHERE list_contains(marts, 'booking_funnel'))
GROUP BY ALL
