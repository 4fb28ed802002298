"""Detect persistent drift between platform conversions and web purchases."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count_if, expr, lead, unix_date


def find_flagged_streaks(reconciliation: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive flagged days for each client and platform."""
    platform_keys = ["client_id", "platform"]
    date_window = Window.partitionBy(*platform_keys).orderBy("date")
    # Gaps and islands: the date minus the running flag count is constant only within a streak.
    streak_id = unix_date("date") - count_if("is_flagged").over(date_window)
    return (
        reconciliation.filter("date IS NOT NULL")
        .withColumns(
            {"streak": streak_id, "is_latest": lead("date").over(date_window).isNull()}
        )
        .filter("is_flagged")
        .groupBy(*platform_keys, "streak")
        .agg(
            expr("min(date) AS first_date"),
            expr("max(date) AS last_date"),
            expr("count(*) AS days"),
            expr("count_if(platform_conversions > ga4_purchases) AS over_days"),
            expr(
                "try_sum(try_subtract(platform_conversions, ga4_purchases)) AS net_gap"
            ),
            expr("bool_or(is_latest) AS is_ongoing"),
        )
        .drop("streak")
    )
