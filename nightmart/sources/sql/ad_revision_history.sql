WITH pulls AS (
    SELECT *, json_array(client_id, table_name, source_date, platform, campaign_name)
        AS campaign_day,
        (matched_ga4_campaign, impressions, clicks, spend, platform_reported_conversions) AS figures
    FROM ad_restatements
    QUALIFY row_number() OVER (PARTITION BY campaign_day,
        pulled_at ORDER BY restatement_id DESC) = 1
), changes AS (
    FROM pulls
    QUALIFY figures IS DISTINCT FROM lag(figures) OVER (
        PARTITION BY campaign_day ORDER BY pulled_at)
)
SELECT * EXCLUDE (restatement_id, pulled_at, campaign_day, figures),
    row_number() OVER versions AS version, pulled_at AS valid_from,
    lead(pulled_at) OVER versions AS valid_to
FROM changes
WINDOW versions AS (PARTITION BY campaign_day ORDER BY pulled_at)
