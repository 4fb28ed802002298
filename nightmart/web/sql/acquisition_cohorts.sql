-- uses: flat_events
WITH dated AS (
    SELECT *, date_trunc('week', source_date)::DATE AS week FROM flat_events
    WHERE source_date IS NOT NULL AND user_pseudo_id IS NOT NULL
), members AS (
    SELECT client_id, user_pseudo_id, min(week) AS cohort_week,
        first(medium ORDER BY source_date, medium) AS medium
    FROM dated WHERE event_name = 'first_visit' GROUP BY ALL
), sizes AS (
    SELECT client_id, cohort_week, medium, count(*) AS cohort_size FROM members GROUP BY ALL
), weeks AS (
    SELECT client_id, cohort_week, members.medium, (week - cohort_week) // 7 AS week_number,
        count(DISTINCT user_pseudo_id) AS active_visitors, coalesce(sum(revenue), 0) AS earned
    FROM members JOIN dated USING (client_id, user_pseudo_id) WHERE week >= cohort_week GROUP BY ALL
)
SELECT client_id, cohort_week, medium, week_number, cohort_size, active_visitors,
    active_visitors / cohort_size AS retention,
    earned::DOUBLE AS revenue,
    sum(earned) OVER (PARTITION BY client_id, cohort_week, medium ORDER BY week_number)::DOUBLE
        AS cumulative_revenue
FROM weeks JOIN sizes USING (client_id, cohort_week, medium)
