-- uses: date_shifts
SELECT booking_system.* REPLACE (source_date + shift_days AS date)
FROM booking_system JOIN date_shifts USING (client_id)
