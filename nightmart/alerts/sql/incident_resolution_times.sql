-- uses: incident_history
-- uses: alert_decisions
WITH timed AS (
    SELECT incident_history.*, first_check AS cause,
        (epoch_us(resolved_at) - epoch_us(opened_at)) / 3_600_000_000 AS duration
    FROM incident_history JOIN alert_decisions ON run_id = opened_run_id
)
SELECT cause, count(*) AS incidents, count(DISTINCT client_id) AS affected_clients,
    count(*) - count(duration) AS still_open, sum(alert_runs)::BIGINT AS alert_runs,
    avg(duration) AS mean_hours,
    list(duration ORDER BY duration)[ceil(count(duration) / 2)::BIGINT] AS median_hours,
    list(duration ORDER BY duration)[ceil(9 * count(duration) / 10)::BIGINT] AS p90_hours
FROM timed GROUP BY ALL
