-- uses: validate_feed_records
-- The records whose verdict is 'ok', with their payload.
SELECT judged.*, if(verdict = 'ok', payload, NULL) AS fields
FROM validate_feed_records AS judged JOIN feed_records USING (record_id)
WHERE verdict = 'ok'
