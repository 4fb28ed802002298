-- uses: flat_events
-- The true counts that channel_audience_overlap estimates.
WITH audiences AS (
    SELECT client_id, channel, list(DISTINCT user_pseudo_id) AS visitors FROM flat_events
    WHERE event_name = 'session_start' AND user_pseudo_id IS NOT NULL GROUP BY ALL
)
SELECT client_id, a.channel AS channel_a, b.channel AS channel_b,
    list_unique(a.visitors || b.visitors) AS either,
    len(list_intersect(a.visitors, b.visitors)) AS shared
FROM audiences AS a JOIN audiences AS b USING (client_id) WHERE channel_a < channel_b
