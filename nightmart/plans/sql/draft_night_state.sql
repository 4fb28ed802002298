-- uses: draft_clients as deployments
-- uses: draft_tables as source_tables
-- uses: draft_overrides as check_settings
-- uses: night_state
FROM night_state
