-- uses: extract_web_analytics
-- The listed tables, and one more for each client with totals from the event log.
FROM source_tables
UNION ALL
SELECT DISTINCT client_id, 'site_events', 'site_events', 'web_analytics' FROM extract_web_analytics
WHERE client_id NOT IN (SELECT client_id FROM source_tables WHERE table_name = 'site_events')
