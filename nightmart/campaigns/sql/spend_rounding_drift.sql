WITH amounts AS (
    SELECT client_id, platform, date_trunc('month', source_date)::DATE AS month,
        spend::DECIMAL(24, 6) AS exact, round(exact, 2) AS away,
        if(abs(away - exact) = 0.005 AND away * 100 % 2 <> 0, 2 * exact - away, away) AS even
    FROM ad_platform WHERE spend IS NOT NULL
)
SELECT client_id, platform, month, count(*) AS ad_rows, sum(exact)::DOUBLE AS exact_spend,
    sum(away)::DOUBLE AS half_away_spend, sum(even)::DOUBLE AS half_even_spend,
    coalesce(-sum(exact) FILTER (exact < 0), 0)::DOUBLE AS credits,
    greatest(abs(sum(away - exact)), abs(sum(even - exact)))::DOUBLE AS max_drift
FROM amounts GROUP BY ALL
