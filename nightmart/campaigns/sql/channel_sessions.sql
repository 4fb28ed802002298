WITH channels AS (
    SELECT client_id, source_date, source || ' / ' || medium AS channel,
        coalesce(sum(sessions), 0)::BIGINT AS sessions
    FROM web_analytics GROUP BY ALL
)
SELECT *, sum(sessions) OVER (PARTITION BY client_id, source_date)::BIGINT AS day_sessions,
    sessions / nullif(day_sessions, 0) AS share
FROM channels
