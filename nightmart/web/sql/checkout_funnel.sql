-- uses: flat_events
WITH timed AS (
    SELECT client_id, session, event_name, event_timestamp AS moment FROM flat_events
    WHERE session IS NOT NULL AND event_timestamp IS NOT NULL
), viewed AS (
    SELECT * FROM timed WHERE event_name = 'view_item'
), carted AS (
    SELECT * FROM timed AS e WHERE event_name = 'add_to_cart' AND EXISTS (
        FROM viewed AS p
        WHERE p.client_id = e.client_id AND p.session = e.session AND p.moment <= e.moment)
), checked_out AS (
    SELECT * FROM timed AS e WHERE event_name = 'begin_checkout' AND EXISTS (
        FROM carted AS p
        WHERE p.client_id = e.client_id AND p.session = e.session AND p.moment <= e.moment)
), bought AS (
    SELECT * FROM timed AS e WHERE event_name = 'purchase' AND EXISTS (
        FROM checked_out AS p
        WHERE p.client_id = e.client_id AND p.session = e.session AND p.moment <= e.moment)
), reached AS (
    SELECT 0 AS step, * FROM timed UNION ALL SELECT 1, * FROM viewed
    UNION ALL SELECT 2, * FROM carted UNION ALL SELECT 3, * FROM checked_out
    UNION ALL SELECT 4, * FROM bought
), steps AS (
    SELECT client_id, unnest([0, 1, 2, 3, 4]) AS step,
        unnest(['session', 'view_item', 'add_to_cart', 'begin_checkout', 'purchase']) AS step_name
    FROM (SELECT DISTINCT client_id FROM timed)
), counted AS (
    SELECT client_id, step, step_name, count(DISTINCT session) AS sessions
    FROM steps LEFT JOIN reached USING (client_id, step) GROUP BY ALL
)
SELECT *,
    sessions / nullif(lag(sessions) OVER (PARTITION BY client_id ORDER BY step), 0) AS step_rate
FROM counted
