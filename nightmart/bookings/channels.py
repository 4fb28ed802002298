"""Attribute bookings to web traffic by acquisition channel."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from nightmart.campaigns.demand import aggregate_daily_channel_sessions
from nightmart.functions.labels import web_channel
from nightmart.functions.measures import sums_or_zero
from nightmart.functions.money import to_money_decimal, ratio
from nightmart.marts.days import SOURCE_DAY_KEY, aggregate_daily_totals
from nightmart.operators.apportion import RemainderPolicy, apportion
from nightmart.operators.combine import aggregate_on_spine
from nightmart.operators.joins import join_on
from nightmart.operators.ordering import has_skewed_group
from nightmart.sources.schemas import conform_to_schema

CHANNEL_FUNNEL_SCHEMA = """client_id STRING, channel STRING, sessions BIGINT, appointments_booked BIGINT,
    appointments_completed BIGINT, booking_revenue DOUBLE, untraced_booked BIGINT,
    untraced_revenue DOUBLE, bookings_per_session DOUBLE"""


def build_channel_funnel(web: DataFrame, bookings: DataFrame) -> DataFrame:
    """Sum sessions and bookings per channel. Bookings with no same-day traffic are untraced."""
    daily_totals = aggregate_on_spine(
        [
            web.select(
                *SOURCE_DAY_KEY, web_channel(), lit(1).alias("web_rows"), "sessions"
            ),
            bookings.select(
                *SOURCE_DAY_KEY,
                col("acquisition_channel").alias("channel"),
                "appointments_booked",
                "appointments_completed",
                to_money_decimal("booking_revenue").alias("booking_revenue"),
            ),
        ],
        [*SOURCE_DAY_KEY, "channel"],
    )
    is_untraced = expr("web_rows IS NULL OR source_date IS NULL OR channel IS NULL")
    channel_totals = daily_totals.groupBy("client_id", "channel").agg(
        *sums_or_zero(
            "sessions",
            "appointments_booked",
            "appointments_completed",
            "booking_revenue",
            untraced_booked=when(is_untraced, col("appointments_booked")),
            untraced_revenue=when(is_untraced, col("booking_revenue")),
        )
    )
    funnel = channel_totals.withColumn(
        "bookings_per_session", ratio("appointments_booked", "sessions")
    )
    return conform_to_schema(funnel, CHANNEL_FUNNEL_SCHEMA)


def apportion_bookings(web: DataFrame, bookings: DataFrame) -> DataFrame:
    """Allocate each day's bookings across its channels as integers, weighted by sessions."""
    dated_web = web.filter("source_date IS NOT NULL")
    daily_bookings = aggregate_daily_totals(bookings, "appointments_booked")
    channel_weights = join_on(
        aggregate_daily_channel_sessions(dated_web), daily_bookings, SOURCE_DAY_KEY
    ).selectExpr(
        *SOURCE_DAY_KEY,
        "channel",
        "coalesce(appointments_booked, 0) AS total",
        "sessions AS weight",
    )
    is_skewed = has_skewed_group(dated_web, SOURCE_DAY_KEY)
    return apportion(
        channel_weights,
        SOURCE_DAY_KEY,
        "channel",
        RemainderPolicy.LARGEST_WEIGHT,
        is_skewed,
    )
