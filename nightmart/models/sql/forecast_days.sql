-- The columns of booking_forecast that do not depend on the model.
SELECT client_id, forecast_date,
    coalesce(sum(appointments_booked) FILTER (source_date = forecast_date), 0) AS actual,
    coalesce(sum(appointments_booked) FILTER (isodow(source_date) = isodow(forecast_date)
        AND source_date BETWEEN '2021-01-11' AND '2021-01-17'), 0) AS baseline
FROM (SELECT *, DATE '2021-01-18' + unnest(range(14))::INTEGER AS forecast_date FROM booking_system)
GROUP BY ALL HAVING min(source_date) <= '2021-01-17'
