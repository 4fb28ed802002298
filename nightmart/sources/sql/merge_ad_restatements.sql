WITH ads AS (
    SELECT * EXCLUDE (date),
        json_array(client_id, table_name, source_date, platform, campaign_name) AS campaign_day
    FROM ad_platform
), winners AS (
    SELECT *, json_array(client_id, table_name, source_date, platform, campaign_name)
        AS campaign_day
    FROM ad_restatements
    QUALIFY row_number() OVER (
        PARTITION BY campaign_day ORDER BY pulled_at DESC, restatement_id DESC) = 1
)
SELECT * EXCLUDE (campaign_day), 'kept' AS origin, NULL::BIGINT AS restatement_id
FROM ads ANTI JOIN winners USING (campaign_day)
UNION ALL BY NAME
SELECT * EXCLUDE (campaign_day, pulled_at),
    if(campaign_day IN (SELECT campaign_day FROM ads), 'updated', 'inserted') AS origin
FROM winners
