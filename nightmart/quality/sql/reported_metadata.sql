-- uses: report_objects
SELECT run_id, client_id, finished_at,
    try_cast(metadata ->> 'window_start' AS DATE) AS window_start,
    try_cast(metadata ->> 'window_end' AS DATE) AS window_end,
    try_cast(metadata -> 'historical_totals' ->> 'spend_anomaly' AS BIGINT) AS spikes,
    try_cast(metadata -> 'historical_totals' ->> 'reconciliation_flag_count' AS BIGINT) AS flags,
    to_json({'window_end': window_end, 'spikes': spikes, 'flags': flags})::VARCHAR AS note
FROM (SELECT *, object -> 'metadata' AS metadata FROM report_objects WHERE object IS NOT NULL)
