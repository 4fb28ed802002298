-- uses: daily_web_history
SELECT * FROM daily_web_history WHERE source_date BETWEEN DATE '2020-11-01' AND DATE '2021-01-31'
