-- uses: exact_activity
SELECT * REPLACE (
    spend::DOUBLE AS spend, web_revenue::DOUBLE AS web_revenue,
    booking_revenue::DOUBLE AS booking_revenue
)
FROM exact_activity
