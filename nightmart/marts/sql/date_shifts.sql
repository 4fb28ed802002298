-- uses: raw_dates
SELECT client_id, latest_date,
    if(date_shift, DATE '2021-01-31' - latest_date, 0)::INTEGER AS shift_days
FROM (SELECT client_id, max(source_date) AS latest_date FROM raw_dates GROUP BY ALL)
LEFT JOIN deployments USING (client_id)
