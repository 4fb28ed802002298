WITH gaps AS (
    SELECT *, appointments_booked - appointments_completed - no_shows AS gap FROM booking_system
)
SELECT client_id, table_name, sum(appointments_booked) FILTER (gap IS NOT NULL)::BIGINT AS booked,
    coalesce(sum(gap) FILTER (gap > 0), 0)::BIGINT AS without_outcome,
    coalesce(-sum(gap) FILTER (gap < 0), 0)::BIGINT AS surplus_outcomes,
    floor(100 * (booked - without_outcome) / nullif(booked, 0))::BIGINT AS settled_pct
FROM gaps GROUP BY client_id, table_name
