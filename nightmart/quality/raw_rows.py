"""Diagnostics for incomplete or anomalous raw rows, used to trace a failed check to its source."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, try_sum

from nightmart.functions.money import to_money_decimal
from nightmart.operators.combine import stack
from nightmart.sources.inputs import DailyTables
from nightmart.sources.schemas import ADS, BOOKINGS, WEB

# Key columns of each source category. The last one is used as the row's label.
RAW_KEYS = {
    WEB: ("source_date", "source", "medium", "campaign"),
    ADS: ("source_date", "platform", "campaign_name"),
    BOOKINGS: ("source_date", "acquisition_channel", "service_category"),
}


def any_null(columns: Sequence[str]) -> Column:
    """Return a condition that is true if any column is null. Empty strings are not null."""
    return expr(" OR ".join(f"{name} IS NULL" for name in columns))


def find_rows_with_null_keys(daily: DailyTables) -> DataFrame:
    """Return raw rows with a null key column, along with the names of the null columns."""

    def select_null_key_rows(category: str, df: DataFrame) -> DataFrame:
        keys = RAW_KEYS[category]
        null_names_sql = ", ".join(f"if({key} IS NULL, '{key}', NULL)" for key in keys)
        return df.filter(any_null(keys)).selectExpr(
            f"'{category}' AS source_category",
            "client_id",
            "table_name",
            "source_date",
            f"{keys[-1]} AS label",
            f"concat_ws(',', {null_names_sql}) AS null_columns",
        )

    return stack(
        select_null_key_rows(category, df)
        for category, df in daily.by_category().items()
    )


def count_missing_ad_values(ads: DataFrame) -> DataFrame:
    """Count rows per ad table that are missing a usable join key, spend or all count metrics."""
    return ads.groupBy("client_id", "table_name").agg(
        expr("count(*) AS ad_rows"),
        expr("count_if(nullif(matched_ga4_campaign, '') IS NULL) AS without_key"),
        expr("count_if(spend IS NULL) AS without_spend"),
        expr("count_if(spend IS NULL AND ifnull(clicks, 0) > 0) AS unpriced_clicks"),
        expr(
            """count_if(coalesce(impressions, clicks, platform_reported_conversions) IS NULL)
               AS without_counts"""
        ),
    )


def summarize_ad_row_conditions(ads: DataFrame) -> DataFrame:
    """Aggregate row count and spend per platform by the first matching anomaly, or 'ordinary'."""
    condition = expr("""CASE WHEN spend < 0 THEN 'credit'
                WHEN clicks > impressions THEN 'clicks_exceed_impressions'
                WHEN platform_reported_conversions > clicks THEN 'conversions_exceed_clicks'
                WHEN spend > 0 AND clicks = 0 THEN 'spend_without_clicks'
                WHEN spend = 0 THEN if(clicks > 0, 'free_clicks', 'idle')
                ELSE 'ordinary' END AS condition""")
    return ads.groupBy("client_id", "platform", condition).agg(
        count("*").alias("ad_rows"),
        try_sum(to_money_decimal("spend")).cast("double").alias("spend"),
    )


def compute_booking_balance(bookings: DataFrame) -> DataFrame:
    """Reconcile booked appointments against completions plus no-shows for each booking table."""
    diff_sql = "(appointments_booked - appointments_completed - no_shows)"
    totals = bookings.groupBy("client_id", "table_name").agg(
        expr(
            f"try_sum(appointments_booked) FILTER (WHERE {diff_sql} IS NOT NULL) AS booked"
        ),
        expr(f"try_sum(greatest({diff_sql}, 0)) AS without_outcome"),
        expr(f"try_sum(abs(least({diff_sql}, 0))) AS surplus_outcomes"),
    )
    return totals.selectExpr(
        "*",
        "floor(try_divide(100 * (booked - without_outcome), booked)) AS settled_pct",
    )
