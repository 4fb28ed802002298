-- uses: flat_events
WITH parsed AS (
    SELECT *, if(regexp_full_match(event_date, '\d{4}-\d\d-\d\d'), try_cast(event_date AS DATE),
        NULL)
        AS iso_day
    FROM flat_events
)
SELECT client_id,
    CASE WHEN source_date IS NOT NULL THEN 'compact' WHEN iso_day IS NOT NULL THEN 'iso'
        ELSE 'unreadable' END AS written_as,
    count(*) AS events,
    count(*) FILTER (
        coalesce(source_date, iso_day) <> make_timestamp(epoch_us(event_timestamp))::DATE
    ) AS off_utc_day,
    min(coalesce(source_date, iso_day))::VARCHAR AS first_day,
    max(coalesce(source_date, iso_day))::VARCHAR AS last_day
FROM parsed GROUP BY ALL
