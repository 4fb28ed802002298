SELECT * EXCLUDE (restatement_id, pulled_at), restatement_id, pulled_at,
    count(*) OVER campaign_day AS pulls
FROM ad_restatements
WINDOW campaign_day AS (PARTITION BY client_id, table_name, source_date, platform, campaign_name)
QUALIFY row_number() OVER (campaign_day ORDER BY pulled_at DESC, restatement_id DESC) = 1
