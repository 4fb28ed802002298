SELECT client_id, event_date, count(*) AS events,
    count(*) FILTER (event_name = 'purchase') AS purchases,
    coalesce(sum(len(event_params)), 0)::BIGINT AS params,
    min(event_timestamp) AS first_event_at, max(event_timestamp) AS last_event_at
FROM web_events
WHERE regexp_full_match(event_date, '[0-9]{8}')
    AND try_strptime(event_date, '%Y%m%d') BETWEEN DATE '2020-11-01' AND DATE '2021-01-31'
GROUP BY ALL
