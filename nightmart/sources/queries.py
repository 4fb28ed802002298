"""Named queries that ingest, validate, merge and export source data."""

from pyspark.sql import DataFrame, SparkSession

from nightmart.operators.joins import join_on
from nightmart.operators.ordering import add_global_row_number
from nightmart.run import DEFAULT_RUN, Run
from nightmart.sources import deliveries, restatements
from nightmart.sources.inputs import InputTables
from nightmart.sources.schemas import (
    ADS,
    BOOKINGS,
    WEB,
    get_category_schema,
    conform_to_schema,
)
from nightmart.sources.scratch import materialize, new_scratch_path
from nightmart.sources.shards import EventShards, summarize_shards
from nightmart.sources.warehouse import Warehouse


def scan_date_shards(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Shard the event log by date and summarize the shards in the run's date range."""
    shards = EventShards(Warehouse.scratch(spark))
    shards.replace(InputTables(spark, data_dir)["web_events"])
    return summarize_shards(shards.scan(run.first_day, run.yesterday))


def listed_web_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of all configured web tables, with their source name."""
    inputs = InputTables(spark, data_dir)
    return deliveries.read_source(inputs[WEB], inputs["source_tables"], WEB)


def union_ad_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the configured ad tables as CSV, JSON and Parquet, then read and union the extracts."""
    inputs = InputTables(spark, data_dir)
    source_tables = inputs["source_tables"]
    ads = deliveries.read_source(inputs[ADS], source_tables, ADS)
    extracts = deliveries.export_in_all_formats(
        ads, ADS, new_scratch_path(spark, "deliveries")
    )
    return deliveries.read_source(
        deliveries.union_sources(spark, extracts), source_tables, ADS
    )


def rows_per_source_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per raw table and source date across all categories."""
    dates = InputTables(spark, data_dir).daily().source_dates()
    return dates.groupBy(dates.columns).count().withColumnRenamed("count", "raw_rows")


def sorted_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all clients' daily campaign demand, globally sorted when read in file name order."""
    demand = InputTables(spark, data_dir)[WEB].select(
        "client_id", "source_date", "campaign", "purchases"
    )
    return Warehouse.scratch(spark).export(
        "exports/campaign_demand", add_global_row_number(demand)
    )


def merge_ad_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest pull of each campaign day into the raw ad table and return the result."""
    inputs = InputTables(spark, data_dir)
    table = restatements.RestatedAdsTable(Warehouse.scratch(spark))
    table.replace(inputs[ADS])
    table.merge(inputs["ad_restatements"])
    return table.read()


def ad_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each restated campaign day with its validity period (SCD Type 2)."""
    history = restatements.build_revision_history(
        InputTables(spark, data_dir)["ad_restatements"]
    )
    return Warehouse.scratch(spark).store("raw/ad_revisions", history)
