"""Named queries over the web event log."""

from pyspark.sql import DataFrame, SparkSession

from nightmart.sources.inputs import InputTables
from nightmart.sources.schemas import conform_to_schema
from nightmart.sources.warehouse import Warehouse
from nightmart.web import attribution, audits, markov, sessions, sketches, visitors
from nightmart.web.events import FLAT_EVENTS_SCHEMA, flatten


def flatten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten events, extracting parameters into columns and filling default traffic labels."""
    return conform_to_schema(_load_flat_events(spark, data_dir), FLAT_EVENTS_SCHEMA)


def web_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the session table with timestamps, landing page, engagement and purchases."""
    session_table = sessions.build_session_table(_load_flat_events(spark, data_dir))
    return Warehouse.scratch(spark).store("web/sessions", session_table)


def checkout_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions that reach item view, cart, checkout and purchase, in that order."""
    return sessions.compute_checkout_funnel(_load_flat_events(spark, data_dir))


def session_scoped_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each campaign's purchases under first-user and session-scoped attribution."""
    return attribution.compute_session_scoped_attribution(
        _load_flat_events(spark, data_dir)
    )


def multi_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute channel revenue by first-touch, last-touch and linear models (28-day lookback)."""
    return attribution.multi_touch_attribution(_load_flat_events(spark, data_dir))


def markov_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute buyers to channels by the drop in conversion probability when each is removed."""
    return markov.compute_markov_attribution(_load_flat_events(spark, data_dir))


def acquisition_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention and revenue of new visitors by acquisition week and medium."""
    return visitors.compute_acquisition_cohorts(_load_flat_events(spark, data_dir))


def stable_visitor_buckets(
    spark: SparkSession, data_dir: str, seed: int = 11
) -> DataFrame:
    """Assign each visitor a deterministic hash, ratio and bucket for holdout groups."""
    return visitors.assign_visitor_buckets(
        InputTables(spark, data_dir)["web_events"], seed
    )


def identity_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link visitors into persons by shared logins to avoid double counting across devices."""
    return visitors.stitch_identities(_load_flat_events(spark, data_dir))


def duplicate_purchase_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate purchase events inflate daily purchases and revenue."""
    return audits.audit_duplicate_purchases(_load_flat_events(spark, data_dir))


def late_event_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much data missed each day's first nightly run and when the last event arrived."""
    return audits.late_events(_load_flat_events(spark, data_dir))


def parameter_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report session ID and page coverage by event name to help find broken tags."""
    return audits.audit_parameter_coverage(_load_flat_events(spark, data_dir))


def lost_session_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events and sessions each client loses to string-typed session IDs."""
    return audits.audit_lost_session_ids(InputTables(spark, data_dir)["web_events"])


def event_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each client's event date formats to show how many excluded events are recoverable."""
    return audits.audit_event_date_formats(_load_flat_events(spark, data_dir))


def approx_web_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily users and sessions per medium with a single small shuffle."""
    return sketches.estimate_daily_traffic(_load_flat_events(spark, data_dir))


def rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors over a rolling 28-day window from stored daily sketches."""
    daily_sketches = sketches.build_daily_visitor_sketches(
        _load_flat_events(spark, data_dir)
    )
    return sketches.estimate_rolling_reach(
        Warehouse.scratch(spark).store("web/visitor_sketches", daily_sketches)
    )


def order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value percentiles per client and first-user medium."""
    return sketches.estimate_order_value_quantiles(_load_flat_events(spark, data_dir))


def channel_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of visitors shared by each pair of a client's channels."""
    return sketches.estimate_audience_overlap(_load_flat_events(spark, data_dir))


def _load_flat_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten(InputTables(spark, data_dir)["web_events"])
