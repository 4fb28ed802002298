FROM (
    SELECT 'web_analytics' AS source_category, client_id, table_name, source_date, campaign
        AS label,
        concat_ws(',', if(source_date IS NULL, 'source_date', NULL),
            if(source IS NULL, 'source', NULL), if(medium IS NULL, 'medium', NULL),
            if(campaign IS NULL, 'campaign', NULL)) AS null_columns
    FROM web_analytics
    UNION ALL
    SELECT 'ad_platform', client_id, table_name, source_date, campaign_name,
        concat_ws(',', if(source_date IS NULL, 'source_date', NULL),
            if(platform IS NULL, 'platform', NULL), if(campaign_name IS NULL, 'campaign_name',
                NULL))
    FROM ad_platform
    UNION ALL
    SELECT 'booking_system', client_id, table_name, source_date, service_category,
        concat_ws(',', if(source_date IS NULL, 'source_date', NULL),
            if(acquisition_channel IS NULL, 'acquisition_channel', NULL),
            if(service_category IS NULL, 'service_category', NULL))
    FROM booking_system
)
WHERE null_columns <> ''
