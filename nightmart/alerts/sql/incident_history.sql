-- uses: alert_decisions
WITH sequenced AS (
    SELECT client_id, run_id, finished_at, should_alert,
        row_number() OVER (PARTITION BY client_id ORDER BY finished_at, run_id) AS place
    FROM alert_decisions JOIN run_reports USING (run_id, client_id)
), spans AS (
    SELECT client_id, min(place) AS first, max(place) AS last
    FROM (
        SELECT *, place - row_number() OVER (PARTITION BY client_id ORDER BY place) AS spell
        FROM sequenced WHERE should_alert
    )
    GROUP BY client_id, spell
)
SELECT s.client_id, row_number() OVER (PARTITION BY s.client_id ORDER BY first) AS incident_number,
    opening.run_id AS opened_run_id, opening.finished_at AS opened_at,
    latest.run_id AS last_alert_run_id, last - first + 1 AS alert_runs,
    clean.run_id AS resolved_run_id, clean.finished_at AS resolved_at
FROM spans AS s
JOIN sequenced AS opening ON opening.client_id = s.client_id AND opening.place = first
JOIN sequenced AS latest ON latest.client_id = s.client_id AND latest.place = last
LEFT JOIN sequenced AS clean ON clean.client_id = s.client_id AND clean.place = last + 1
