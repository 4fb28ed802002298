"""The flat view of the nested event log on which every web analysis starts."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, expr, get, lit

from nightmart.functions.dates import parse_compact_date
from nightmart.functions.labels import (
    DEFAULT_LABELS,
    fill_default_labels,
    null_if_empty,
)
from nightmart.functions.money import to_money_decimal

VISITOR_KEYS = ["client_id", "user_pseudo_id"]
SESSION_KEYS = [*VISITOR_KEYS, "ga_session_id"]
HAS_SESSION_KEYS = "user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL"

FLAT_EVENTS_SCHEMA = """client_id STRING, source_date DATE, event_timestamp TIMESTAMP, event_name STRING,
    user_pseudo_id STRING, source STRING, medium STRING, campaign STRING, ga_session_id BIGINT,
    page_location STRING, purchase_revenue DOUBLE"""


def event_param(key: str, field: str) -> Column:
    """One value field of an event's first parameter with this key; null if there is none.

    Looking the value up by position, not with a lambda, stays in generated code and lets the
    Parquet scan skip the other value fields, among them the long page addresses.
    """
    position = array_position("event_params.key", key).cast("int")
    return get(f"event_params.value.{field}", position - 1)


def flatten(events: DataFrame) -> DataFrame:
    """One flat row per event. Columns that a job does not use are neither read nor computed.

    `source`, `medium` and `campaign` tell how the visitor was first won; `channel` and
    `session_campaign` how this session began. `revenue` is `purchase_revenue` as a decimal.
    """
    flat = events.select(
        "client_id",
        "event_date",
        parse_compact_date("event_date").alias("source_date"),
        "event_timestamp",
        "exported_at",
        "event_name",
        "user_pseudo_id",
        null_if_empty("user_id").alias("login"),
        "device_category",
        "traffic_source.source",
        "traffic_source.medium",
        col("traffic_source.name").alias("campaign"),
        event_param("ga_session_id", "int_value").alias("ga_session_id"),
        event_param("engagement_time_msec", "int_value").alias("engagement_msec"),
        event_param("page_location", "string_value").alias("page_location"),
        event_param("medium", "string_value").alias("channel"),
        event_param("campaign", "string_value").alias("session_campaign"),
        null_if_empty("ecommerce.transaction_id").alias("transaction_id"),
        col("ecommerce.purchase_revenue_in_usd").alias("purchase_revenue"),
        to_money_decimal("ecommerce.purchase_revenue_in_usd").alias("revenue"),
    )
    session_labels = {
        "channel": DEFAULT_LABELS["medium"],
        "session_campaign": DEFAULT_LABELS["campaign"],
    }
    return fill_default_labels(flat, DEFAULT_LABELS | session_labels)


def event_date_between(first_day: date, last_day: date) -> Column:
    """Whether `event_date` spells a day of the inclusive range.

    Listing the days parses no event's date, and the list reaches the scan, where it prunes
    shards and row groups.
    """
    days = (
        first_day + timedelta(days=n) for n in range((last_day - first_day).days + 1)
    )
    listed = ", ".join(f"'{day:%Y%m%d}'" for day in days)
    return expr(f"event_date IN ({listed})") if listed else lit(False)
