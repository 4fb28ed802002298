-- uses: merge_ad_restatements as ad_platform
-- uses: night_state
FROM night_state
