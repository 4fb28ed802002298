-- uses: flat_events
SELECT client_id, source_date, event_timestamp, event_name, user_pseudo_id, source, medium,
    campaign, ga_session_id, page_location, purchase_revenue
FROM flat_events
