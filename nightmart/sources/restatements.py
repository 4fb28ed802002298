"""Ad metrics restated by a platform: upsert the latest pull and track the revision history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, struct

from nightmart.operators.combine import stack
from nightmart.operators.joins import join_on, semi_join, anti_join
from nightmart.operators.ordering import (
    has_skewed_group,
    next_row,
    previous_row,
    row_number,
    scan,
)
from nightmart.sources.schemas import AD_FACTS_SCHEMA, conform_to_schema
from nightmart.sources.warehouse import Warehouse

CAMPAIGN_DAY_KEYS = [
    "client_id",
    "table_name",
    "source_date",
    "platform",
    "campaign_name",
]
RESTATED_COLUMNS = [
    "matched_ga4_campaign",
    "impressions",
    "clicks",
    "spend",
    "platform_reported_conversions",
]

AD_ROW_SCHEMA = (
    f"client_id STRING, table_name STRING, source_date DATE, {AD_FACTS_SCHEMA}"
)
MERGED_ADS_SCHEMA = f"{AD_ROW_SCHEMA}, origin STRING, restatement_id BIGINT"
AD_REVISIONS_SCHEMA = (
    f"{AD_ROW_SCHEMA}, version BIGINT, valid_from TIMESTAMP, valid_to TIMESTAMP"
)


def get_latest_pulls(pulls: DataFrame, *aggregates: Column) -> DataFrame:
    """Return each campaign day's latest pull (last to arrive on a tie) and aggregates of all pulls."""
    latest = F.max(struct("pulled_at", "restatement_id", *RESTATED_COLUMNS)).alias(
        "winner"
    )
    grouped = pulls.groupBy(*CAMPAIGN_DAY_KEYS).agg(latest, *aggregates)
    return grouped.select("*", "winner.*").drop("winner")


def apply_latest_pulls(ads: DataFrame, pulls: DataFrame) -> DataFrame:
    """Upsert like `apply_restatements`, but without the audit columns needed for later merges."""
    restated = stack(
        [anti_join(ads, pulls, CAMPAIGN_DAY_KEYS), get_latest_pulls(pulls)]
    )
    return conform_to_schema(restated, AD_ROW_SCHEMA)


def add_restatement_columns(ads: DataFrame) -> DataFrame:
    """Convert raw ad rows to the schema that `apply_restatements` accepts and returns."""
    return ads.selectExpr(
        *CAMPAIGN_DAY_KEYS,
        *RESTATED_COLUMNS,
        "'kept' AS origin",
        "CAST(NULL AS BIGINT) AS restatement_id",
        "CAST(NULL AS TIMESTAMP) AS pulled_at",
    )


def apply_restatements(ads: DataFrame, pulls: DataFrame) -> DataFrame:
    """Upsert the latest pull of each campaign day, replacing all existing rows for that key.

    Previously merged rows are compared with the new pulls by their own `pulled_at`, so the merge is
    idempotent and batches can be applied in any order.
    """
    original = ads.filter("origin = 'kept'")
    latest_pulls = get_latest_pulls(
        stack([pulls, ads.filter("origin != 'kept'")]),
        F.max("origin").alias("earlier_origin"),
    )
    updated_keys = (
        semi_join(original.select(CAMPAIGN_DAY_KEYS), pulls, CAMPAIGN_DAY_KEYS)
        .distinct()
        .withColumn("origin", lit("updated"))
    )
    restated = join_on(latest_pulls, updated_keys, CAMPAIGN_DAY_KEYS).withColumn(
        "origin", expr("coalesce(earlier_origin, origin, 'inserted')")
    )
    unchanged = anti_join(original, pulls, CAMPAIGN_DAY_KEYS)
    return stack([unchanged, restated.drop("earlier_origin")])


class RestatedAdsTable:
    """The stored raw ad table. A merge rewrites only the date partitions that its pulls touch."""

    def __init__(self, warehouse: Warehouse):
        self._table = warehouse.table(
            "raw/restated_ads",
            f"{MERGED_ADS_SCHEMA}, pulled_at TIMESTAMP",
            source_date=col("source_date"),
        )

    def replace(self, ads: DataFrame) -> None:
        self._table.replace(add_restatement_columns(ads))

    def merge(self, pulls: DataFrame) -> None:
        self._table.revise(
            lambda existing: apply_restatements(existing, pulls),
            self._table.partitions_of(pulls),
        )

    def read(self) -> DataFrame:
        return conform_to_schema(self._table.read(), MERGED_ADS_SCHEMA)


def build_revision_history(pulls: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per version of a campaign day, with its validity period.

    A pull that repeats the previous values creates no new version; reverting to older values does.
    """
    is_skewed = has_skewed_group(pulls, CAMPAIGN_DAY_KEYS)
    snapshots = pulls.groupBy(
        *CAMPAIGN_DAY_KEYS, col("pulled_at").alias("valid_from")
    ).agg(max_by(struct(*RESTATED_COLUMNS), "restatement_id").alias("figures"))
    order_by = ["valid_from"]
    changes = scan(
        snapshots,
        CAMPAIGN_DAY_KEYS,
        order_by,
        split=is_skewed,
        before=previous_row("figures"),
    ).filter("NOT figures <=> before.figures")
    versions = scan(
        changes.drop("before"),
        CAMPAIGN_DAY_KEYS,
        order_by,
        split=is_skewed,
        version=row_number(),
        after=next_row("valid_from"),
    )
    return conform_to_schema(
        versions.selectExpr("*", "figures.*", "after.valid_from AS valid_to"),
        AD_REVISIONS_SCHEMA,
    )
