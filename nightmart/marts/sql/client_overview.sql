-- uses: exact_activity
SELECT client_id, sum(spend)::DOUBLE AS spend, sum(sessions)::BIGINT AS sessions,
    sum(purchases)::BIGINT AS purchases, sum(appointments_booked)::BIGINT AS appointments_booked,
    sum(no_shows)::BIGINT AS no_shows
FROM exact_activity GROUP BY ALL
