-- uses: raw_dates
-- uses: build_marts
WITH owners AS (
    SELECT client_id, trim(dataset_prefix, e' \t\n\r\f' || chr(11)) AS prefix FROM deployments
    QUALIFY count(*) OVER (PARTITION BY prefix) = 1 AND prefix != ''
), tables AS (
    SELECT client_id, '_raw' AS layer, table_name, source_category AS shape,
        count(raw_dates.client_id) AS row_count, max(source_date) AS last_date
    FROM source_tables LEFT JOIN raw_dates USING (client_id, table_name, source_category)
    GROUP BY ALL
    UNION ALL
    SELECT client_id, '_marts', mart, mart, row_count, last_date
    FROM build_marts WHERE status = 'built'
), shapes (layer, shape, column_names) AS (
    VALUES
    ('_raw', 'web_analytics', 'source_date,date,source,medium,campaign,sessions,users,new_users,'
        || 'engaged_sessions,purchases,purchase_revenue'),
    ('_raw', 'ad_platform', 'source_date,date,platform,campaign_name,matched_ga4_campaign,'
        || 'impressions,clicks,spend,platform_reported_conversions'),
    ('_raw', 'booking_system', 'source_date,date,booking_date,service_category,appointments_booked,'
        || 'appointments_completed,no_shows,booking_revenue,acquisition_channel'),
    ('_marts', 'daily_performance', 'date,platform,campaign,spend,clicks,impressions,ga4_sessions,'
        || 'ga4_purchases,ga4_revenue,platform_conversions,cpa,roas'),
    ('_marts', 'reconciliation', 'date,platform,ga4_purchases,platform_conversions,'
        || 'absolute_discrepancy,discrepancy_pct,baseline_status,is_flagged'),
    ('_marts', 'booking_funnel', 'date,spend,ga4_sessions,appointments_booked,'
        || 'appointments_completed,no_shows,booking_revenue,cost_per_booking,'
        || 'revenue_per_spend_dollar'),
    ('_marts', 'kpi_summary', 'rolling_window_days,window_start,window_end,spend,clicks,'
        || 'impressions,ga4_sessions,ga4_purchases,ga4_revenue,platform_conversions,'
        || 'cost_per_booking,no_show_rate,reconciliation_flag_count')
)
SELECT client_id, prefix || layer AS namespace, table_name, column_names, row_count, last_date
FROM owners JOIN tables USING (client_id) JOIN shapes USING (layer, shape)
