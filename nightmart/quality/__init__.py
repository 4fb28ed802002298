"""Data quality checks and reports for marts and sources."""
