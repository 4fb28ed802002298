-- uses: load_ad_feed
-- uses: load_booking_feed
WITH given AS (
    SELECT 'ad_platform' AS source_category, client_id, table_name, spend AS amount, source_date
    FROM ad_platform
    UNION ALL
    SELECT 'booking_system', client_id, table_name, booking_revenue, source_date FROM booking_system
), stored AS (
    SELECT unnest(['before', 'stopped']) AS stage, * FROM given
    UNION ALL
    SELECT 'retried', 'ad_platform', client_id, table_name, spend, source_date FROM load_ad_feed
    UNION ALL
    SELECT 'retried', 'booking_system', client_id, table_name, booking_revenue, source_date
    FROM load_booking_feed
)
SELECT stage, source_category, client_id, table_name, count(*) AS row_count,
    sum(amount::DECIMAL(24, 6))::DOUBLE AS amount, max(source_date) AS last_date
FROM stored GROUP BY ALL
