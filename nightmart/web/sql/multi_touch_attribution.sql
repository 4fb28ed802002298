-- uses: flat_events
WITH timed AS (
    SELECT *, epoch_us(event_timestamp) AS moment FROM flat_events
    WHERE user_pseudo_id IS NOT NULL AND event_timestamp IS NOT NULL
), touches AS (
    SELECT DISTINCT client_id, user_pseudo_id, moment, channel
    FROM timed WHERE event_name = 'session_start'
), purchases AS (
    SELECT row_number() OVER () AS purchase, client_id, user_pseudo_id, moment,
        coalesce(purchase_revenue, 0) AS amount
    FROM timed WHERE event_name = 'purchase'
), paths AS (
    SELECT p.client_id, coalesce(t.channel, '(unattributed)') AS channel, amount,
        row_number() OVER (PARTITION BY purchase ORDER BY t.moment, t.channel) AS place,
        count(*) OVER (PARTITION BY purchase) AS length
    FROM purchases AS p LEFT JOIN touches AS t
        ON t.client_id = p.client_id AND t.user_pseudo_id = p.user_pseudo_id
        AND t.moment BETWEEN p.moment - 28 * 86_400_000_000 AND p.moment
)
SELECT client_id, channel,
    sum(1 / length) AS linear_purchases,
    sum(amount / length) AS linear_revenue,
    sum(if(place = 1, amount, 0)) AS first_touch_revenue,
    sum(if(place = length, amount, 0)) AS last_touch_revenue
FROM paths GROUP BY ALL
