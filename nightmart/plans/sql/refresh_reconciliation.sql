-- uses: unshifted_reconciliation as earlier
-- uses: merge_ad_restatements as ad_platform
-- uses: unshifted_reconciliation as later
SELECT later.client_id, later.date, later.platform,
    if(earlier.client_id IS NULL, 'added', 'changed') AS change_type,
    earlier.ga4_purchases AS old_purchases, later.ga4_purchases AS new_purchases,
    earlier.platform_conversions AS old_conversions, later.platform_conversions AS new_conversions,
    earlier.is_flagged AS old_flag, later.is_flagged AS new_flag
FROM later LEFT JOIN earlier ON earlier.client_id = later.client_id
    AND earlier.date IS NOT DISTINCT FROM later.date
    AND earlier.platform IS NOT DISTINCT FROM later.platform
WHERE old_purchases IS DISTINCT FROM new_purchases
    OR old_conversions IS DISTINCT FROM new_conversions
