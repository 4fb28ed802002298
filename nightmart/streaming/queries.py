"""Named queries that backfill a streaming job from historical data and return its result."""

from pyspark.sql import DataFrame, SparkSession

from nightmart.sources.inputs import InputTables
from nightmart.sources.warehouse import Warehouse
from nightmart.streaming.backfill import backfill
from nightmart.streaming.events import (
    DailyWebStream,
    EventDedupStream,
    VisitSessionizationStream,
)
from nightmart.streaming.feeds import (
    AdUpsertStream,
    FeedIngestStream,
    FeedProgressStream,
    ReconciliationStream,
)
from nightmart.streaming.incidents import IncidentStream


def stream_web_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily web totals incrementally as event exports arrive."""
    return backfill(
        DailyWebStream(Warehouse.scratch(spark)), InputTables(spark, data_dir)
    )


def stream_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate web events, no matter how often or how late they are redelivered."""
    return backfill(
        EventDedupStream(Warehouse.scratch(spark)), InputTables(spark, data_dir)
    )


def stream_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each visitor's events into visits using a 30-minute inactivity gap."""
    return backfill(
        VisitSessionizationStream(Warehouse.scratch(spark)),
        InputTables(spark, data_dir),
    )


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest ad and booking records and summarize the accepted and quarantined rows."""
    return backfill(
        FeedIngestStream(Warehouse.scratch(spark)), InputTables(spark, data_dir)
    )


def stream_ad_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest metrics for each restated campaign day from out-of-order pulls."""
    return backfill(
        AdUpsertStream(Warehouse.scratch(spark)), InputTables(spark, data_dir)
    )


def stream_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile platform conversions with web purchases as the two feeds arrive independently."""
    inputs = InputTables(spark, data_dir)
    return backfill(
        ReconciliationStream(Warehouse.scratch(spark), inputs["deployments"]), inputs
    )


def stream_source_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest date in each of a client's three feeds, and their low watermark."""
    return backfill(
        FeedProgressStream(Warehouse.scratch(spark)), InputTables(spark, data_dir)
    )


def stream_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open, update and resolve each client's incidents as run reports arrive."""
    return backfill(
        IncidentStream(Warehouse.scratch(spark)), InputTables(spark, data_dir)
    )
