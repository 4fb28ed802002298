-- uses: flat_events
-- The values from which order_value_quantiles picks.
SELECT client_id, medium, list(purchase_revenue ORDER BY purchase_revenue) AS orders
FROM flat_events WHERE event_name = 'purchase' AND purchase_revenue IS NOT NULL GROUP BY ALL
