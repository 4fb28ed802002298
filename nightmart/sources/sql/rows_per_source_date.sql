-- uses: raw_dates
SELECT *, count(*) AS raw_rows FROM raw_dates GROUP BY ALL
