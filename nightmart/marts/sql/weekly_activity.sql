-- uses: exact_activity
SELECT client_id, date_trunc('week', source_date)::DATE AS week,
    coalesce(sum(spend), 0)::DOUBLE AS spend, coalesce(sum(sessions), 0)::BIGINT AS sessions,
    coalesce(sum(appointments_booked), 0)::BIGINT AS appointments_booked
FROM exact_activity GROUP BY ALL
