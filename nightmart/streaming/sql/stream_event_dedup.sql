SELECT client_id, event_date, event_timestamp, event_name, user_pseudo_id,
    ecommerce.transaction_id, ecommerce.purchase_revenue_in_usd AS purchase_revenue
FROM (SELECT DISTINCT * EXCLUDE (exported_at) FROM web_events)
