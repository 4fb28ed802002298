-- uses: unshifted_reconciliation
-- uses: date_shifts
SELECT mart.* REPLACE (date + shift_days AS date)
FROM unshifted_reconciliation AS mart JOIN date_shifts USING (client_id)
