"""Defaults, normalization and join keys for traffic labels."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import btrim, coalesce, expr, lit, lower, nullif

# Placeholders that web analytics tools use for traffic without a source, medium or campaign.
DEFAULT_LABELS = {"source": "(direct)", "medium": "(none)", "campaign": "(not set)"}


def null_if_empty(column: str | Column) -> Column:
    """Convert empty strings to null. Whitespace is not trimmed."""
    return nullif(column, lit(""))


def fill_default_labels(df: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Replace null or empty strings with each column's default."""
    return df.withColumns(
        {
            name: coalesce(null_if_empty(name), lit(default))
            for name, default in defaults.items()
        }
    )


def match_key(campaign_col: str) -> Column:
    """Build the join key of manually tagged ads and web campaigns: lowercased, not trimmed."""
    return lower(campaign_col).alias("match_key")


def web_channel() -> Column:
    """Format the channel as `source / medium`, as booking systems do. Null if either is null."""
    return expr("concat(source, ' / ', medium) AS channel")


def trim_whitespace(column: str) -> Column:
    """Strip leading and trailing spaces, tabs and line breaks."""
    return btrim(column, lit(" \t\n\v\f\r"))
