-- Classifies a table called `counts`, which the using file provides.
WITH measured AS (
    SELECT counts.*, platform_conversions - ga4_purchases AS gap,
        coalesce(reconciliation_threshold_pct, 10) AS tolerance,
        round(((100 * gap::DECIMAL(24, 6) * 1_000_000_000)::HUGEINT
            // nullif((ga4_purchases * 1_000_000)::HUGEINT, 0))::DECIMAL(30, 0) * 0.001, 2)::DOUBLE
            AS percentage
    FROM counts LEFT JOIN deployments USING (client_id)
)
SELECT * EXCLUDE (gap, tolerance, percentage), abs(gap) AS absolute_discrepancy,
    if(ga4_purchases = 0 AND platform_conversions = 0, 0, percentage) AS discrepancy_pct,
    if(ga4_purchases = 0, 'zero_baseline', 'normal') AS baseline_status,
    if(ga4_purchases = 0, platform_conversions > 0, abs(percentage) > tolerance) AS is_flagged
FROM measured
