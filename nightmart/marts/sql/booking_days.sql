SELECT client_id, source_date, sum(appointments_booked)::BIGINT AS appointments_booked,
    sum(appointments_completed)::BIGINT AS appointments_completed,
    sum(no_shows)::BIGINT AS no_shows,
    round(sum(booking_revenue::DECIMAL(24, 6)), 2)::DOUBLE AS booking_revenue
FROM booking_system GROUP BY ALL
