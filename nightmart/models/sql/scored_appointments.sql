-- The columns of no_show_model that do not depend on the model.
WITH usable AS (
    FROM booking_system WHERE appointments_booked > 0 AND no_shows BETWEEN 0 AND appointments_booked
), cells AS (
    SELECT client_id, service_category, acquisition_channel, isodow(source_date) AS weekday,
        sum(appointments_booked) AS appointments_booked, sum(no_shows) AS no_shows
    FROM usable WHERE source_date >= '2021-01-04' GROUP BY ALL
)
SELECT *, (
    SELECT (coalesce(sum(no_shows), 0) + 1) / (coalesce(sum(appointments_booked), 0) + 2)
    FROM usable
    WHERE source_date < '2021-01-04'
        AND service_category IS NOT DISTINCT FROM cells.service_category
) AS baseline_rate
FROM cells
