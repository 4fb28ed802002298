SELECT client_id, source_name, ad_platform.* EXCLUDE (client_id)
FROM ad_platform JOIN source_tables USING (client_id, table_name)
WHERE source_category = 'ad_platform'
