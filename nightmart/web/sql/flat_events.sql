-- The nested event log in plain columns.
WITH looked_up AS (
    SELECT *,
        list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value AS session_value,
        list_filter(event_params, lambda p: p.key = 'page_location')[1].value AS page_value,
        list_filter(event_params, lambda p: p.key = 'medium')[1].value AS medium_value,
        list_filter(event_params, lambda p: p.key = 'campaign')[1].value AS campaign_value,
        list_filter(event_params, lambda p: p.key = 'engagement_time_msec')[1].value AS time_value
    FROM web_events
)
SELECT client_id, event_date, event_timestamp, exported_at, event_name, user_pseudo_id, user_id,
    CASE WHEN regexp_full_match(event_date, '[0-9]{8}') AND event_date >= '0001'
        THEN try_strptime(event_date, '%Y%m%d')::DATE END AS source_date,
    coalesce(nullif(traffic_source.source, ''), '(direct)') AS source,
    coalesce(nullif(traffic_source.medium, ''), '(none)') AS medium,
    coalesce(nullif(traffic_source.name, ''), '(not set)') AS campaign,
    session_value.int_value AS ga_session_id,
    session_value.string_value AS session_text,
    CASE WHEN user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL
        THEN {'visitor': user_pseudo_id, 'id': ga_session_id} END AS session,
    page_value.string_value AS page_location,
    time_value.int_value AS engagement_msec,
    coalesce(nullif(medium_value.string_value, ''), '(none)') AS channel,
    coalesce(nullif(campaign_value.string_value, ''), '(not set)') AS session_campaign,
    nullif(ecommerce.transaction_id, '') AS transaction_id,
    ecommerce.purchase_revenue_in_usd AS purchase_revenue,
    ecommerce.purchase_revenue_in_usd::DECIMAL(24, 6) AS revenue
FROM looked_up
