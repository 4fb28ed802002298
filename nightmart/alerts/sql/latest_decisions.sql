-- uses: alert_decisions
-- The decision on each deployed client's latest run, with where its alerts go.
SELECT alert_decisions.*, issue_alerts, chat_alerts,
    make_timestamp(epoch_us(finished_at))::DATE AS run_day
FROM alert_decisions JOIN run_reports USING (run_id, client_id) JOIN deployments USING (client_id)
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY finished_at DESC, run_id DESC) = 1
