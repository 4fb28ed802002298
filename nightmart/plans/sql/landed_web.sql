-- uses: extract_web_analytics
-- The web table as the extract step lands it.
FROM web_analytics
UNION ALL BY NAME SELECT *, 'site_events' AS table_name FROM extract_web_analytics
