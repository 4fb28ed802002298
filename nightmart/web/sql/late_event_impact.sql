-- uses: flat_events
WITH judged AS (
    SELECT *, epoch_us(exported_at) > epoch_us(source_date + INTERVAL 31 HOURS) AS is_late
    FROM flat_events WHERE source_date IS NOT NULL
)
SELECT client_id, source_date, count(*) AS events, count(*) FILTER (is_late) AS late_events,
    count(DISTINCT session) AS sessions,
    count(DISTINCT session) - count(DISTINCT session) FILTER (NOT is_late) AS late_sessions,
    count(*) FILTER (is_late AND event_name = 'purchase') AS late_purchases,
    coalesce(sum(revenue) FILTER (is_late), 0)::DOUBLE AS late_revenue,
    max(exported_at) AS settled_at
FROM judged GROUP BY ALL
