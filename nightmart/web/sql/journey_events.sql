-- uses: flat_events
-- The touches and purchases of which journeys are made.
SELECT DISTINCT client_id, user_pseudo_id, event_timestamp, event_name = 'purchase' AS is_purchase,
    channel
FROM flat_events
WHERE event_name IN ('session_start', 'purchase')
    AND user_pseudo_id IS NOT NULL AND event_timestamp IS NOT NULL
