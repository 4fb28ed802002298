FROM draft_source_tables
