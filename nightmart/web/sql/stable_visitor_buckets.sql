SELECT client_id, user_pseudo_id,
    ('0x' || md5('11||' || client_id || '||' || user_pseudo_id)[:12])::BIGINT AS hash_value,
    hash_value % 10000 / 10000 AS ratio,
    (hash_value % 2)::INTEGER AS bucket,
    events
FROM (SELECT client_id, user_pseudo_id, count(*) AS events FROM web_events GROUP BY ALL)
WHERE user_pseudo_id IS NOT NULL
