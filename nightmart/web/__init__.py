"""Analyses of the web event log: traffic, sessions, attribution and audiences."""
