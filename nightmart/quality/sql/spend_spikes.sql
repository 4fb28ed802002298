-- uses: spend_days
WITH series AS (
    SELECT spend_days.*, (spend * 100)::HUGEINT AS cents,
        coalesce(rolling_window_days, 28) AS length, coalesce(threshold, 2) AS k,
        row_number() OVER (PARTITION BY client_id ORDER BY source_date NULLS FIRST) AS place
    FROM spend_days LEFT JOIN deployments USING (client_id)
    LEFT JOIN (FROM check_settings WHERE check_name = 'spend_anomaly') USING (client_id)
), compared AS (
    SELECT day.client_id, day.source_date, day.spend::DOUBLE AS spend, day.k,
        avg(past.cents) / 100 AS rolling_avg, stddev_pop(past.cents) / 100 AS rolling_stddev,
        sum(day.cents - past.cents) AS excess,
        count(past.cents) * sum(past.cents * past.cents) - sum(past.cents) * sum(past.cents)
            AS spread
    FROM series AS day LEFT JOIN series AS past
        ON past.client_id = day.client_id AND day.place - past.place BETWEEN 1 AND day.length - 1
    GROUP BY ALL
)
SELECT * EXCLUDE (k, excess, spread), coalesce(excess > k * sqrt(spread), false) AS is_spike
FROM compared
