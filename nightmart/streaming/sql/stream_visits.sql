WITH paused AS (
    SELECT *, epoch_us(event_timestamp) - epoch_us(lag(event_timestamp) OVER visitor) AS pause
    FROM web_events WHERE user_pseudo_id IS NOT NULL AND event_timestamp IS NOT NULL
    WINDOW visitor AS (PARTITION BY client_id, user_pseudo_id ORDER BY event_timestamp)
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1_800_000_000) OVER visitor AS visit
    FROM paused WINDOW visitor AS (PARTITION BY client_id, user_pseudo_id ORDER BY event_timestamp)
)
SELECT client_id, user_pseudo_id, min(event_timestamp) AS started_at,
    max(event_timestamp) AS ended_at, count(*) AS events,
    count(*) FILTER (event_name = 'purchase') AS purchases
FROM numbered GROUP BY client_id, user_pseudo_id, visit
