"""Derive alert decisions, issues and incidents from data quality reports."""
