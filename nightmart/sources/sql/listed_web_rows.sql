SELECT client_id, source_name, web_analytics.* EXCLUDE (client_id)
FROM web_analytics JOIN source_tables USING (client_id, table_name)
WHERE source_category = 'web_analytics'
