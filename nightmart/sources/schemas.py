"""Explicit schemas for the input tables. The library never infers types from data."""

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

WEB, ADS, BOOKINGS = CATEGORIES = ("web_analytics", "ad_platform", "booking_system")

WEB_FACTS_SCHEMA = """source STRING, medium STRING, campaign STRING, sessions BIGINT, users BIGINT,
    new_users BIGINT, engaged_sessions BIGINT, purchases BIGINT, purchase_revenue DOUBLE"""
AD_FACTS_SCHEMA = """platform STRING, campaign_name STRING, matched_ga4_campaign STRING,
    impressions BIGINT, clicks BIGINT, spend DOUBLE, platform_reported_conversions BIGINT"""
BOOKING_FACTS_SCHEMA = """booking_date DATE, service_category STRING, appointments_booked BIGINT,
    appointments_completed BIGINT, no_shows BIGINT, booking_revenue DOUBLE,
    acquisition_channel STRING"""

_DAILY_KEYS_SCHEMA = "client_id STRING, table_name STRING, source_date DATE, date DATE"
_LEDGER_KEYS_SCHEMA = "client_id STRING, branch STRING, source_date DATE"

INPUT_SCHEMAS = {
    "deployments": """client_id STRING, display_name STRING, dataset_prefix STRING,
        date_shift BOOLEAN, reconciliation_threshold_pct INT, rolling_window_days INT,
        issue_alerts BOOLEAN, chat_alerts BOOLEAN""",
    "source_tables": """client_id STRING, table_name STRING, source_name STRING,
        source_category STRING""",
    "check_settings": "client_id STRING, check_name STRING, threshold INT, severity STRING",
    "web_events": """client_id STRING, event_date STRING, event_timestamp TIMESTAMP,
        exported_at TIMESTAMP, event_name STRING, user_pseudo_id STRING, user_id STRING,
        device_category STRING,
        traffic_source STRUCT<source STRING, medium STRING, name STRING>,
        ecommerce STRUCT<purchase_revenue_in_usd DOUBLE, transaction_id STRING>,
        event_params ARRAY<STRUCT<key STRING,
            value STRUCT<string_value STRING, int_value BIGINT, double_value DOUBLE>>>""",
    WEB: f"{_DAILY_KEYS_SCHEMA}, {WEB_FACTS_SCHEMA}",
    ADS: f"{_DAILY_KEYS_SCHEMA}, {AD_FACTS_SCHEMA}",
    BOOKINGS: f"{_DAILY_KEYS_SCHEMA}, {BOOKING_FACTS_SCHEMA}",
    "ad_restatements": f"""restatement_id BIGINT, pulled_at TIMESTAMP, client_id STRING,
        table_name STRING, source_date DATE, {AD_FACTS_SCHEMA}""",
    "feed_records": """record_id BIGINT, client_id STRING, table_name STRING,
        source_category STRING, payload STRING""",
    "run_reports": """run_id BIGINT, client_id STRING, finished_at TIMESTAMP, outcome STRING,
        report STRING""",
    "alert_issues": """issue_number BIGINT, client_id STRING, title STRING, issue_state STRING,
        opened_at TIMESTAMP""",
    "spend_history": f"{_LEDGER_KEYS_SCHEMA}, platform STRING, spend DOUBLE",
    "revenue_history": f"{_LEDGER_KEYS_SCHEMA}, booking_revenue DOUBLE",
}

# Each settings table has a draft: a full copy with edits that have not been validated yet.
SETTINGS_TABLES = ("deployments", "source_tables", "check_settings")
INPUT_SCHEMAS |= {f"draft_{name}": INPUT_SCHEMAS[name] for name in SETTINGS_TABLES}


@cache
def struct_type(schema: str) -> StructType:
    """Parse a DDL schema string into a StructType."""
    return StructType.fromDDL(schema)


def get_category_schema(category: str) -> str:
    """Return the DDL schema of a source category's daily table."""
    if category not in CATEGORIES:
        raise ValueError(
            f"unknown source category {category!r}; expected one of {CATEGORIES}"
        )
    return INPUT_SCHEMAS[category]


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select, reorder and cast columns to match the schema. Decimals are cast to doubles here."""
    target_schema = struct_type(schema)
    missing = sorted(set(target_schema.names) - set(df.columns))
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    return df.to(target_schema)
