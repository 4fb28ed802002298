-- uses: problems_of_settings as problems_of_live
-- uses: problems_of_drafts
SELECT 'live' AS settings, * FROM problems_of_live
UNION ALL
SELECT 'draft', * FROM problems_of_drafts
