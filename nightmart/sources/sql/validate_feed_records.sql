WITH objects AS (
    SELECT *,
        CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload, NULL) END
            AS object,
        if(source_category = 'booking_system', ['source_date', 'date', 'booking_date'],
            ['source_date', 'date']) AS dates,
        if(source_category = 'booking_system',
            ['appointments_booked', 'appointments_completed', 'no_shows'],
            ['impressions', 'clicks', 'platform_reported_conversions']) AS counts,
        if(source_category = 'booking_system', 'booking_revenue', 'spend') AS amount
    FROM feed_records
), judged AS (
    SELECT record_id, client_id, table_name, source_category,
        CASE WHEN object IS NULL THEN 'not_object'
            WHEN list_bool_or(list_transform(dates, lambda field:
                (object ->> field) IS NOT NULL AND NOT (
                    regexp_full_match(object ->> field, '\d{4}-\d\d-\d\d')
                    AND coalesce(year(try_cast(object ->> field AS DATE)) > 0, false)
                ))) THEN 'bad_date'
            WHEN list_bool_or(list_transform(counts, lambda field:
                (object ->> field) IS NOT NULL AND (
                    json_type(object, field) NOT IN ('BIGINT', 'UBIGINT')
                    OR try_cast(object ->> field AS BIGINT) IS NULL
                ))) THEN 'bad_count'
            WHEN json_type(object, amount) NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
                THEN 'bad_money'
            ELSE 'ok' END AS verdict
    FROM objects
)
SELECT *,
    bool_and(verdict = 'ok') OVER (PARTITION BY client_id, table_name, source_category)
        AS pull_accepted
FROM judged
