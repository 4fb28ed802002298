-- uses: sound_records
SELECT r.client_id, r.table_name, r.source_category, count(verdict) AS accepted,
    count(*) - count(verdict) AS quarantined, max((fields ->> 'source_date')::DATE) AS max_date,
    coalesce(sum(
        (fields ->> if(r.source_category = 'ad_platform', 'spend', 'booking_revenue'))::DECIMAL(24,
            6)
    ), 0)::DOUBLE AS amount
FROM feed_records AS r LEFT JOIN sound_records USING (record_id) GROUP BY ALL
