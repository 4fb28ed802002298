-- uses: campaign_ranking
SELECT client_id, lower(campaign) AS match_key, count(*) AS spellings,
    first(campaign ORDER BY sessions DESC, campaign) AS usual_spelling,
    bool_or(campaign = upper(campaign)) AS seen_in_capitals,
    (sum(sessions) - max(sessions))::BIGINT AS sessions_elsewhere
FROM campaign_ranking GROUP BY ALL HAVING count(*) > 1
