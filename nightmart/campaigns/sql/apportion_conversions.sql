WITH campaigns AS (
    SELECT client_id, source_date, platform, campaign_name,
        coalesce(sum(platform_reported_conversions), 0) AS conversions,
        greatest(coalesce(sum(clicks), 0), 0)::BIGINT AS weight
    FROM ad_platform GROUP BY ALL
), quotas AS (
    SELECT *, sum(conversions) OVER pool::BIGINT AS total,
        coalesce(total * (weight / nullif(sum(weight) OVER pool, 0)), 0) AS quota
    FROM campaigns WINDOW pool AS (PARTITION BY client_id, source_date, platform)
)
SELECT client_id, source_date, platform, campaign_name, total, weight,
    if(total <= 0, 0, floor(quota) + (
        row_number() OVER (pool ORDER BY quota - floor(quota) DESC, campaign_name NULLS FIRST)
        <= total - sum(floor(quota)) OVER pool)::INTEGER)::BIGINT AS allocated
FROM quotas WINDOW pool AS (PARTITION BY client_id, source_date, platform)
