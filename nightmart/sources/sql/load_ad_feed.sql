-- uses: sound_records
-- uses: typed_ad_records
WITH accepted AS (FROM sound_records WHERE source_category = 'ad_platform' AND pull_accepted)
SELECT * EXCLUDE (record_id), 'loaded' AS origin
FROM typed_ad_records SEMI JOIN accepted USING (record_id)
UNION ALL
SELECT *, 'kept' FROM ad_platform ANTI JOIN accepted USING (client_id, table_name)
