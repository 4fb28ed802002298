-- uses: raw_dates
WITH feeds AS (
    SELECT client_id, source_category, max(source_date) AS reached, count(*) AS seen
    FROM raw_dates GROUP BY ALL
)
SELECT client_id, max(reached) FILTER (source_category = 'web_analytics') AS web_max_date,
    max(reached) FILTER (source_category = 'ad_platform') AS ad_max_date,
    max(reached) FILTER (source_category = 'booking_system') AS booking_max_date,
    sum(seen)::BIGINT AS rows_seen, if(count(*) = count(reached), min(reached), NULL) AS watermark,
    max(reached) - watermark AS divergence_days, coalesce(divergence_days <= 1, false) AS is_aligned
FROM feeds GROUP BY client_id
