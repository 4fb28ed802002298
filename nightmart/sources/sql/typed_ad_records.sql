-- uses: sound_records
SELECT record_id, client_id, table_name,
    (fields ->> 'source_date')::DATE AS source_date, (fields ->> 'date')::DATE AS date,
    fields ->> 'platform' AS platform, fields ->> 'campaign_name' AS campaign_name,
    fields ->> 'matched_ga4_campaign' AS matched_ga4_campaign,
    (fields ->> 'impressions')::BIGINT AS impressions, (fields ->> 'clicks')::BIGINT AS clicks,
    (fields ->> 'spend')::DOUBLE AS spend,
    (fields ->> 'platform_reported_conversions')::BIGINT AS platform_reported_conversions
FROM sound_records WHERE source_category = 'ad_platform'
