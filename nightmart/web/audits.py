"""Data quality audits that measure how event log issues affect daily totals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    expr,
    row_number,
    when,
)

from nightmart.functions.dates import parse_iso_date, to_utc_date, make_utc_timestamp
from nightmart.functions.measures import nullable_sums, sums_or_zero
from nightmart.marts.days import SOURCE_DAY_KEY
from nightmart.run import NIGHTLY_HOUR_UTC
from nightmart.sources.schemas import conform_to_schema
from nightmart.web.events import HAS_SESSION_KEYS, event_param

DUPLICATE_PURCHASES_SCHEMA = """client_id STRING, source_date DATE, purchases BIGINT, duplicates BIGINT,
    unidentified BIGINT, revenue DOUBLE, duplicate_revenue DOUBLE"""
LATE_EVENTS_SCHEMA = """client_id STRING, source_date DATE, events BIGINT, late_events BIGINT,
    sessions BIGINT, late_sessions BIGINT, late_purchases BIGINT, late_revenue DOUBLE,
    settled_at TIMESTAMP"""


def audit_duplicate_purchases(flat_events: DataFrame) -> DataFrame:
    """Report duplicate purchase events and their revenue per client and day.

    Transactions are pre-aggregated to one row per day before the window finds the original event,
    so even a placeholder transaction ID reused on every order does not become a hot key.
    """
    nulls_last_sort_key = """struct(event_timestamp IS NULL, event_timestamp, source_date IS NULL,
        source_date, revenue IS NULL, revenue)"""
    transaction_window = Window.partitionBy("client_id", "transaction_id")
    daily_transactions = (
        flat_events.filter("event_name = 'purchase'")
        .groupBy(*SOURCE_DAY_KEY, "transaction_id")
        .agg(
            count("*").alias("purchases"),
            *sums_or_zero("revenue"),
            expr(f"min({nulls_last_sort_key}) AS first"),
        )
        .withColumn(
            "has_original", row_number().over(transaction_window.orderBy("first")) == 1
        )
    )
    has_transaction_id = col("transaction_id").isNotNull()
    daily_totals = daily_transactions.groupBy(SOURCE_DAY_KEY).agg(
        *sums_or_zero(
            "purchases",
            "revenue",
            unidentified=when(~has_transaction_id, col("purchases")),
            duplicates=when(has_transaction_id, expr("purchases - int(has_original)")),
            duplicate_revenue=when(
                has_transaction_id,
                expr("revenue - if(has_original, coalesce(first.revenue, 0), 0)"),
            ),
        )
    )
    return conform_to_schema(daily_totals, DUPLICATE_PURCHASES_SCHEMA)


def late_events(flat_events: DataFrame) -> DataFrame:
    """Report data that missed the next morning's run and the last export time, per client and day."""
    first_run_at = make_utc_timestamp(date_add("source_date", 1), NIGHTLY_HOUR_UTC)
    session_totals = (
        flat_events.filter("source_date IS NOT NULL")
        .withColumn("is_late", col("exported_at") > first_run_at)
        .groupBy(*SOURCE_DAY_KEY, "user_pseudo_id", "ga_session_id")
        .agg(
            expr("count(*) AS events"),
            expr("count_if(is_late) AS late_events"),
            expr("count_if(is_late AND event_name = 'purchase') AS late_purchases"),
            expr("sum(revenue) FILTER (WHERE is_late) AS late_revenue"),
            expr("max(exported_at) AS settled_at"),
        )
    )
    daily_totals = session_totals.groupBy(SOURCE_DAY_KEY).agg(
        *nullable_sums("events", "late_events", "late_purchases"),
        *sums_or_zero("late_revenue"),
        expr(f"count_if({HAS_SESSION_KEYS}) AS sessions"),
        expr(f"count_if({HAS_SESSION_KEYS} AND late_events = events) AS late_sessions"),
        expr("max(settled_at) AS settled_at"),
    )
    return conform_to_schema(daily_totals, LATE_EVENTS_SCHEMA)


def audit_parameter_coverage(flat_events: DataFrame) -> DataFrame:
    """Count events that have the parameters required downstream, per client and event name."""
    return flat_events.groupBy("client_id", "event_name").agg(
        count("*").alias("events"),
        count("ga_session_id").alias("with_session_id"),
        count("page_location").alias("with_page"),
        *sums_or_zero("engagement_msec"),
    )


def audit_lost_session_ids(events: DataFrame) -> DataFrame:
    """Count events with string-typed session IDs and the resulting lost sessions, per client.

    A session is lost only if none of its events has an integer session ID.
    """
    int_id = event_param("ga_session_id", "int_value")
    parsed_id = when(
        int_id.isNull(), event_param("ga_session_id", "string_value").try_cast("long")
    )
    session_id = coalesce(int_id, parsed_id).alias("session")
    session_counts = events.groupBy("client_id", "user_pseudo_id", session_id).agg(
        count(int_id).alias("with_id"),
        count_if(int_id.isNull()).alias("without_id"),
        count(parsed_id).alias("sent_as_text"),
    )
    return session_counts.groupBy("client_id").agg(
        *nullable_sums("without_id", "sent_as_text"),
        expr(
            "count(user_pseudo_id, session) FILTER (WHERE with_id = 0) AS sessions_lost"
        ),
    )


def audit_event_date_formats(flat_events: DataFrame) -> DataFrame:
    """Count events per client and date format, and how many are dated other than their UTC date."""
    iso_date = parse_iso_date(col("event_date"))
    date_format = (
        when(col("source_date").isNotNull(), "compact")
        .when(iso_date.isNotNull(), "iso")
        .otherwise("unreadable")
    )
    parsed_date = coalesce("source_date", iso_date)
    return flat_events.groupBy("client_id", date_format.alias("written_as")).agg(
        count("*").alias("events"),
        count_if(parsed_date != to_utc_date("event_timestamp")).alias("off_utc_day"),
        F.min(parsed_date).cast("string").alias("first_day"),
        F.max(parsed_date).cast("string").alias("last_day"),
    )
