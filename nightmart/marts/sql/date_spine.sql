-- uses: raw_dates
SELECT DISTINCT client_id, source_date FROM raw_dates
