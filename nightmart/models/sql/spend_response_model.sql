WITH days AS (
    SELECT client_id, platform, sum(spend::DECIMAL(24, 6)) AS cost,
        sum(platform_reported_conversions) AS conversions
    FROM ad_platform WHERE platform IS NOT NULL AND source_date IS NOT NULL
    GROUP BY client_id, platform, source_date HAVING cost > 0 AND conversions >= 0
), lines AS (
    SELECT client_id, platform, count(*) AS days,
        count(*) >= 3 AND count(DISTINCT cost) > 1 AS can_fit,
        count(DISTINCT conversions) > 1 AS responds, avg(x) AS mean_x, avg(y) AS mean_y,
        covar_pop(x, y) / var_pop(x) AS slope, corr(x, y) AS correlation
    FROM (SELECT *, ln(cost) AS x, ln(1 + conversions) AS y FROM days) GROUP BY client_id, platform
)
SELECT client_id, platform, days, if(can_fit, if(responds, slope, 0), NULL) AS elasticity,
    mean_y - elasticity * mean_x AS intercept,
    if(can_fit AND responds, correlation * correlation, NULL) AS r_squared
FROM lines
