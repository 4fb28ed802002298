-- uses: channel_sessions
-- uses: booking_days
WITH claims AS (
    SELECT client_id, source_date, channel, coalesce(appointments_booked, 0) AS total,
        greatest(sessions, 0) AS weight
    FROM channel_sessions LEFT JOIN booking_days USING (client_id, source_date)
    WHERE source_date IS NOT NULL
), quotas AS (
    SELECT *, coalesce(total * (weight / nullif(sum(weight) OVER pool, 0)), 0) AS quota
    FROM claims WINDOW pool AS (PARTITION BY client_id, source_date)
)
SELECT * EXCLUDE (quota),
    if(total <= 0, 0, floor(quota) + (
        row_number() OVER (pool ORDER BY weight DESC, channel NULLS FIRST)
        <= total - sum(floor(quota)) OVER pool)::INTEGER)::BIGINT AS allocated
FROM quotas WINDOW pool AS (PARTITION BY client_id, source_date)
