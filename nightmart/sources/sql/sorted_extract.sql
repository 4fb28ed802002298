SELECT row_number() OVER (ORDER BY client_id, source_date NULLS FIRST, campaign NULLS FIRST,
        purchases NULLS FIRST) AS position,
    client_id, source_date, campaign, purchases
FROM web_analytics
