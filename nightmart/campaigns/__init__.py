"""Analyses of ad campaigns: rankings, spend, and gaps in matching ads to web traffic."""
