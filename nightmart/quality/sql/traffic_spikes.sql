-- uses: web_days
WITH series AS (
    SELECT client_id, source_date, ga4_sessions AS sessions,
        coalesce(rolling_window_days, 28) AS length,
        row_number() OVER (PARTITION BY client_id ORDER BY source_date NULLS FIRST) AS place
    FROM web_days LEFT JOIN deployments USING (client_id)
)
SELECT day.client_id, day.source_date, day.sessions, avg(past.sessions) AS rolling_avg,
    stddev_pop(past.sessions) AS rolling_stddev,
    coalesce(day.sessions > rolling_avg + 2 * rolling_stddev + 1e-9, false) AS is_spike
FROM series AS day LEFT JOIN series AS past
    ON past.client_id = day.client_id AND day.place - past.place BETWEEN 1 AND day.length - 1
GROUP BY day.client_id, day.source_date, day.sessions
