-- uses: exact_activity
SELECT client_id, date_trunc('month', source_date)::DATE AS month,
    round(((sum(spend) * 1_000_000_000)::HUGEINT
        // nullif((sum(appointments_booked) * 1_000_000)::HUGEINT, 0))::DECIMAL(30, 0)
            * 0.001, 2)::DOUBLE
        AS cost_per_booking,
    round(((sum(booking_revenue) * 100_000_000_000)::HUGEINT
        // nullif((sum(spend) * 1_000_000)::HUGEINT, 0))::DECIMAL(30, 0) * 0.00001, 4)::DOUBLE
        AS revenue_per_spend_dollar,
    round(((sum(no_shows)::DECIMAL(24, 6) * 100_000_000_000)::HUGEINT
        // nullif((sum(appointments_booked) * 1_000_000)::HUGEINT, 0))::DECIMAL(30, 0)
            * 0.00001, 4)::DOUBLE
        AS no_show_rate
FROM exact_activity GROUP BY ALL
