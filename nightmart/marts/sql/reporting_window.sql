-- uses: date_shifts
-- uses: category_dates
WITH reach AS (
    SELECT client_id, if(count(*) = count(max_date), min(max_date), NULL) AS watermark
    FROM category_dates GROUP BY ALL
), settled AS (
    SELECT client_id, if(date_shift, shift_days, 0) AS shift, watermark,
        coalesce(rolling_window_days, 28) AS length
    FROM deployments LEFT JOIN date_shifts USING (client_id) LEFT JOIN reach USING (client_id)
)
SELECT client_id, shift::BIGINT AS shift_days, watermark, length::BIGINT AS rolling_window_days,
    watermark + shift - (length - 1) AS window_start, watermark + shift AS window_end
FROM settled
