-- uses: campaign_ranking
WITH hashed AS (
    SELECT DISTINCT client_id, platform, campaign_name,
        ('0x' || md5('11||' || platform || '||' || campaign_name || '||display-name')[:12])::BIGINT
            AS hash_value
    FROM ad_platform WHERE platform IS NOT NULL AND campaign_name IS NOT NULL
), shuffled AS (
    SELECT *, row_number() OVER (
        PARTITION BY client_id, platform ORDER BY hash_value, campaign_name)
        AS position
    FROM hashed
)
SELECT s.*, campaign AS web_campaign
FROM shuffled AS s
LEFT JOIN campaign_ranking AS r ON r.client_id = s.client_id AND campaign_rank = position
