-- uses: unshifted_performance
-- uses: date_shifts
SELECT mart.* REPLACE (date + shift_days AS date)
FROM unshifted_performance AS mart JOIN date_shifts USING (client_id)
