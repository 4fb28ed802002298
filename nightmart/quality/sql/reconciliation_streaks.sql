-- uses: unshifted_reconciliation
WITH dated AS (
    SELECT *, max(date) OVER (PARTITION BY client_id, platform) AS latest
    FROM unshifted_reconciliation WHERE date IS NOT NULL
), flagged AS (
    SELECT *, date - row_number() OVER (PARTITION BY client_id, platform ORDER BY date)::INTEGER
        AS streak
    FROM dated WHERE is_flagged
)
SELECT client_id, platform, min(date) AS first_date, max(date) AS last_date, count(*) AS days,
    count(*) FILTER (platform_conversions > ga4_purchases) AS over_days,
    sum(platform_conversions - ga4_purchases)::BIGINT AS net_gap,
    max(date) = max(latest) AS is_ongoing
FROM flagged GROUP BY client_id, platform, streak
