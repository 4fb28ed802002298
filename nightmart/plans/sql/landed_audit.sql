-- uses: audited_tables as source_tables
-- uses: landed_web as web_analytics
-- uses: load_ad_feed as ad_platform
-- uses: load_booking_feed as booking_system
-- uses: extraction_audit
-- What the extract step returns, except for the time at which it ran.
FROM extraction_audit
