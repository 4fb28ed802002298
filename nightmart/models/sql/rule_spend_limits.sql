-- The columns of learned_spend_limits that do not depend on the model.
SELECT client_id, source_date, spend,
    avg(spend) OVER earlier + 2 * stddev_pop(spend) OVER earlier AS rule_limit
FROM (
    SELECT client_id, source_date, coalesce(sum(spend::DECIMAL(24, 6)), 0)::DOUBLE AS spend
    FROM ad_platform WHERE source_date IS NOT NULL GROUP BY ALL
)
WINDOW earlier AS (
    PARTITION BY client_id ORDER BY source_date ROWS BETWEEN 27 PRECEDING AND 1 PRECEDING
)
QUALIFY source_date >= '2021-01-04' AND count(*) OVER earlier >= 7
