-- uses: latest_decisions
-- uses: alert_digests
-- uses: alert_dispatch
SELECT client_id, run_id, run_day, 'issue' AS channel, issue_number, action, alert_dispatch.title,
    CASE action
        WHEN 'resolved' THEN printf('Closing: the run of %s was clean.', report_date)
        WHEN 'superseded' THEN printf('Closing: this alert continues in #%d.', superseded_by)
        ELSE printf('The run of %s ended with status `%s`.', report_date, status)
            || repeat(chr(10), 2) || item_table END AS body
FROM alert_dispatch JOIN latest_decisions USING (client_id, run_id)
LEFT JOIN alert_digests USING (client_id, run_id)
UNION ALL
SELECT client_id, run_id, run_day, 'chat', NULL, 'notified', NULL, summary
FROM latest_decisions JOIN alert_digests USING (client_id, run_id) WHERE chat_alerts
