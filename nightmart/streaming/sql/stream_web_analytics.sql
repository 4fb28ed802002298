-- uses: daily_web_history
SELECT * EXCLUDE (date) FROM daily_web_history
