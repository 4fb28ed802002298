-- uses: sound_records
WITH accepted AS (FROM sound_records WHERE source_category = 'booking_system' AND pull_accepted)
SELECT client_id, table_name,
    (fields ->> 'source_date')::DATE AS source_date, (fields ->> 'date')::DATE AS date,
    (fields ->> 'booking_date')::DATE AS booking_date,
    fields ->> 'service_category' AS service_category,
    (fields ->> 'appointments_booked')::BIGINT AS appointments_booked,
    (fields ->> 'appointments_completed')::BIGINT AS appointments_completed,
    (fields ->> 'no_shows')::BIGINT AS no_shows,
    (fields ->> 'booking_revenue')::DOUBLE AS booking_revenue,
    fields ->> 'acquisition_channel' AS acquisition_channel, 'loaded' AS origin
FROM accepted
UNION ALL
SELECT *, 'kept' FROM booking_system ANTI JOIN accepted USING (client_id, table_name)
