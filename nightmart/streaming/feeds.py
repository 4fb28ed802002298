"""Streaming jobs over the ad, booking and daily web feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from nightmart.functions.measures import nullable_sums, sums_or_zero
from nightmart.functions.money import to_money_decimal
from nightmart.marts.calendar import CLIENT_KEY
from nightmart.marts.days import SOURCE_DAY_KEY
from nightmart.marts.performance import AD_DAY_KEYS
from nightmart.marts.reconciliation import compute_matched_counts, reconcile
from nightmart.operators.combine import stack
from nightmart.operators.joins import anti_join
from nightmart.plans.reconciliation_refresh import IncrementalReconciliation
from nightmart.quality.checks import MAX_DIVERGENCE_DAYS
from nightmart.sources.feeds import PULL, QUARANTINED_RECORDS, judge_records
from nightmart.sources.inputs import DailyTables
from nightmart.sources.ledger import BatchLedger
from nightmart.sources.raw import FEED_CATEGORIES
from nightmart.sources.restatements import (
    AD_ROW_SCHEMA,
    CAMPAIGN_DAY_KEYS,
    get_latest_pulls,
)
from nightmart.sources.schemas import (
    ADS,
    BOOKINGS,
    CATEGORIES,
    WEB,
    get_category_schema,
    conform_to_schema,
)
from nightmart.sources.scratch import cached
from nightmart.sources.warehouse import Warehouse
from nightmart.streaming.job import StreamJob

LATEST_ADS_SCHEMA = (
    f"{AD_ROW_SCHEMA}, restatement_id BIGINT, pulled_at TIMESTAMP, pulls BIGINT"
)
RECONCILIATION_LEDGER_SCHEMA = """client_id STRING, source_date DATE, is_ad BOOLEAN, platform STRING,
    campaign_name STRING, matched_ga4_campaign STRING, platform_reported_conversions BIGINT,
    campaign STRING, purchases BIGINT"""
FEED_STATUS_SCHEMA = """client_id STRING, web_max_date DATE, ad_max_date DATE, booking_max_date DATE,
    rows_seen BIGINT, watermark DATE, divergence_days BIGINT, is_aligned BOOLEAN"""


class FeedIngestStream(StreamJob):
    """Parses JSON records into typed tables, quarantining invalid ones without blocking others."""

    name = "feed_ingest"
    feeds = ("feed_records",)

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.typed = {
            name: BatchLedger(
                warehouse, f"live/{name}", get_category_schema(name), "source_date"
            )
            for name in FEED_CATEGORIES
        }
        self.quarantine = BatchLedger(
            warehouse, "quarantine/live_records", QUARANTINED_RECORDS
        )

    def prepare(self, records: DataFrame) -> DataFrame:
        is_unknown_category = ~col("source_category").isin(*FEED_CATEGORIES)
        status = when(is_unknown_category, "unknown_category").otherwise(col("verdict"))
        return judge_records(records).withColumn("verdict", status)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        routes = [(self.quarantine, "verdict != 'ok'")] + [
            (table, f"verdict = 'ok' AND source_category = '{category}'")
            for category, table in self.typed.items()
        ]
        with cached(batch_df) as records:
            for table, condition in routes:
                table.record(records.filter(condition), batch_id)

    def result(self) -> DataFrame:
        """Return accepted and quarantined counts, latest date and total amount per source table."""
        amount_cols = {ADS: "spend", BOOKINGS: "booking_revenue"}
        accepted_dfs = [
            table.read().select(
                "client_id",
                "table_name",
                lit(category).alias("source_category"),
                "source_date",
                to_money_decimal(amount_cols[category]).alias("amount"),
            )
            for category, table in self.typed.items()
        ]
        return (
            stack([*accepted_dfs, self.quarantine.read().select(*PULL, "verdict")])
            .groupBy(*PULL)
            .agg(
                expr("count_if(verdict IS NULL) AS accepted"),
                expr("count(verdict) AS quarantined"),
                expr("max(source_date) AS max_date"),
                *sums_or_zero("amount"),
            )
            .withColumn("amount", col("amount").cast("double"))
        )


class AdUpsertStream(StreamJob):
    """Upserts the latest pull for each campaign day, regardless of arrival order."""

    name = "ad_upsert"
    feeds = ("ad_restatements",)

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._latest = warehouse.table(
            "live/latest_ads",
            f"{LATEST_ADS_SCHEMA}, batch BIGINT",
            source_date=col("source_date"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        pulls = batch_df.selectExpr("*", "1L AS pulls", f"{batch_id}L AS batch")

        def merge_pulls(existing: DataFrame) -> DataFrame:
            # Each row records the last batch that updated it, so a replay does not double count.
            unapplied = anti_join(
                pulls, existing.filter(existing.batch == batch_id), CAMPAIGN_DAY_KEYS
            )
            return get_latest_pulls(
                stack([existing, unapplied]),
                *nullable_sums("pulls"),
                F.max("batch").alias("batch"),
            )

        self._latest.revise(merge_pulls, self._latest.partitions_of(batch_df))

    def result(self) -> DataFrame:
        return conform_to_schema(self._latest.read(), LATEST_ADS_SCHEMA)


class ReconciliationStream(StreamJob):
    """Reconciles ad conversions with web purchases as the two feeds arrive independently.

    Either feed can revise a day at any time, so each micro-batch appends its aggregates to a
    ledger, and the affected client days are recomputed from that ledger.
    """

    name = "reconciliation"
    feeds = (ADS, WEB)

    def __init__(self, warehouse: Warehouse, deployments: DataFrame):
        super().__init__(warehouse)
        self._deployments = deployments
        self._mart = IncrementalReconciliation(warehouse, "live/reconciliation")
        self._ledger = BatchLedger(
            warehouse,
            "live/claims_and_sales",
            RECONCILIATION_LEDGER_SCHEMA,
            "source_date",
        )

    def prepare(self, ads: DataFrame, web: DataFrame) -> DataFrame:
        ad_conversions = ads.selectExpr(
            *AD_DAY_KEYS, "true AS is_ad", "platform_reported_conversions"
        )
        web_purchases = web.filter("purchases != 0").selectExpr(
            *SOURCE_DAY_KEY, "false AS is_ad", "campaign", "purchases"
        )
        return stack([ad_conversions, web_purchases])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_totals = batch_df.groupBy(*AD_DAY_KEYS, "is_ad", "campaign").agg(
            *nullable_sums("platform_reported_conversions", "purchases")
        )
        self._ledger.record(batch_totals, batch_id)
        affected = self._ledger.affected_by(batch_id, SOURCE_DAY_KEY)
        counts = compute_matched_counts(
            affected.filter("is_ad"), affected.filter("NOT is_ad")
        )
        self._mart.upsert(reconcile(counts, self._deployments))

    def result(self) -> DataFrame:
        return self._mart.read()


class FeedProgressStream(StreamJob):
    """Tracks the latest date in each of a client's three daily feeds.

    The state is one small row per client, so it lives in Spark's state store. The number of state
    partitions is fixed by the shuffle partition setting at the first start, and a few are enough.
    """

    name = "feed_progress"
    feeds = CATEGORIES
    output_mode = "update"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._status = warehouse.table("live/feed_status", FEED_STATUS_SCHEMA)

    def prepare(self, *streams: DataFrame) -> DataFrame:
        feeds = dict(zip(("web", "ad", "booking"), CATEGORIES))
        agg_exprs = [count("*").alias("rows_seen")]
        for feed, category in feeds.items():
            feed_filter = f"source_category = '{category}'"
            agg_exprs.append(
                expr(
                    f"max(source_date) FILTER (WHERE {feed_filter}) AS {feed}_max_date"
                )
            )
            agg_exprs.append(expr(f"bool_or({feed_filter}) AS has_{feed}"))
        has_undated_feed = " OR ".join(
            f"(has_{feed} AND {feed}_max_date IS NULL)" for feed in feeds
        )
        max_date_cols = ", ".join(f"{feed}_max_date" for feed in feeds)
        return (
            DailyTables(*streams)
            .source_dates()
            .groupBy(CLIENT_KEY)
            .agg(*agg_exprs)
            .selectExpr(
                "*",
                f"if({has_undated_feed}, NULL, least({max_date_cols})) AS watermark",
                f"datediff(greatest({max_date_cols}), watermark) AS divergence_days",
                f"coalesce(divergence_days <= {MAX_DIVERGENCE_DAYS}, false) AS is_aligned",
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._status.upsert(batch_df, CLIENT_KEY)

    def result(self) -> DataFrame:
        return self._status.read()
