-- The marts that each deployed client's sources allow, in the order in which reports list them.
SELECT client_id,
    CASE WHEN NOT list_has_all(listed, ['web_analytics', 'ad_platform']) THEN []
        WHEN list_contains(listed, 'booking_system')
            THEN ['daily_performance', 'reconciliation', 'kpi_summary', 'booking_funnel']
        ELSE ['daily_performance', 'reconciliation', 'kpi_summary'] END AS marts
FROM (
    SELECT client_id, list(source_category) AS listed
    FROM deployments LEFT JOIN source_tables USING (client_id) GROUP BY ALL
)
