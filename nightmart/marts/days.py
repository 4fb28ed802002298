"""Aggregations of the raw tables to one row per client and day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from nightmart.functions.measures import nullable_sums
from nightmart.functions.money import to_money_decimal
from nightmart.marts.calendar import CLIENT_DAY_KEY
from nightmart.marts.performance import aggregate_ad_campaigns
from nightmart.operators.combine import aggregate_on_spine
from nightmart.sources.inputs import DailyTables

SOURCE_DAY_KEY = ["client_id", "source_date"]


def aggregate_daily_totals(
    df: DataFrame, *columns: str, **aliased_columns: str | Column
) -> DataFrame:
    """Sum measures per client and `source_date`. A sum is null if the day has no values."""
    return df.groupBy(*SOURCE_DAY_KEY).agg(*nullable_sums(*columns, **aliased_columns))


def build_date_spine(daily: DailyTables) -> DataFrame:
    """Return the distinct client and date pairs across all raw tables. Date gaps are not filled."""
    return daily.source_dates().select(SOURCE_DAY_KEY).distinct()


def aggregate_daily_web(web: DataFrame) -> DataFrame:
    """Aggregate all web traffic, paid and unpaid, per day, with revenue rounded to cents."""
    totals = aggregate_daily_totals(
        web,
        ga4_sessions="sessions",
        ga4_purchases="purchases",
        ga4_revenue=to_money_decimal("purchase_revenue"),
    )
    return totals.withColumn("ga4_revenue", F.round("ga4_revenue", 2))


def aggregate_daily_bookings(bookings: DataFrame) -> DataFrame:
    """Aggregate bookings per day, with revenue rounded to cents."""
    totals = aggregate_daily_totals(
        bookings,
        "appointments_booked",
        "appointments_completed",
        "no_shows",
        booking_revenue=to_money_decimal("booking_revenue"),
    )
    return totals.withColumn("booking_revenue", F.round("booking_revenue", 2))


def aggregate_daily_spend(ads: DataFrame) -> DataFrame:
    """Sum spend per day, first rounding to cents per campaign to match the marts."""
    return aggregate_daily_totals(
        aggregate_ad_campaigns(ads), spend=F.round("spend", 2)
    )


def aggregate_daily_mart_spend(performance: DataFrame) -> DataFrame:
    """Sum the performance mart's spend per client and `date`."""
    totals = performance.groupBy(*CLIENT_DAY_KEY).agg(
        *nullable_sums(spend=to_money_decimal("spend"))
    )
    return totals.withColumn("spend", F.round("spend", 2))


def aggregate_daily_activity(daily: DailyTables) -> DataFrame:
    """Combine exact, unrounded daily sums of all three raw tables, null where a table has no data."""
    return aggregate_on_spine(
        [
            daily.ads.select(
                *SOURCE_DAY_KEY,
                to_money_decimal("spend").alias("spend"),
                "clicks",
                col("platform_reported_conversions").alias("platform_conversions"),
            ),
            daily.web.select(
                *SOURCE_DAY_KEY,
                "sessions",
                "purchases",
                to_money_decimal("purchase_revenue").alias("web_revenue"),
            ),
            daily.bookings.select(
                *SOURCE_DAY_KEY,
                "appointments_booked",
                "no_shows",
                to_money_decimal("booking_revenue").alias("booking_revenue"),
            ),
        ],
        SOURCE_DAY_KEY,
    )
