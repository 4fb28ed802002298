WITH RECURSIVE logins AS (
    SELECT DISTINCT client_id, user_pseudo_id, nullif(user_id, '') AS login
    FROM web_events WHERE user_pseudo_id IS NOT NULL
), links AS (
    SELECT DISTINCT client_id, a.user_pseudo_id AS relative, b.user_pseudo_id AS further
    FROM logins AS a JOIN logins AS b USING (client_id, login)
), relatives AS (
    SELECT client_id, user_pseudo_id, user_pseudo_id AS relative FROM logins
    UNION
    SELECT client_id, user_pseudo_id, further FROM relatives JOIN links USING (client_id, relative)
)
SELECT r.client_id, r.user_pseudo_id, min(relative) AS person_key,
    count(DISTINCT relative) AS person_visitors, count(DISTINCT login) AS person_logins
FROM relatives AS r JOIN logins AS l ON l.client_id = r.client_id AND l.user_pseudo_id = r.relative
GROUP BY ALL
