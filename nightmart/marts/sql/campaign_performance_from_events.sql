-- uses: extract_web_analytics as web_analytics
-- uses: unshifted_performance
SELECT * FROM unshifted_performance WHERE client_id IN (SELECT client_id FROM web_analytics)
