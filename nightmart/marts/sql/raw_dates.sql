-- Client, table, category and day of every row of the three daily tables.
SELECT client_id, table_name, 'web_analytics' AS source_category, source_date FROM web_analytics
UNION ALL SELECT client_id, table_name, 'ad_platform', source_date FROM ad_platform
UNION ALL SELECT client_id, table_name, 'booking_system', source_date FROM booking_system
