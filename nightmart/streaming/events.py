"""Streaming jobs over the web event log."""

from functools import reduce
from operator import getitem

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    count_if,
    expr,
    lit,
    sha2,
    to_json,
    transform,
    unhex,
    unix_date,
    unix_micros,
    when,
    xxhash64,
)

from nightmart.functions.dates import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    parse_compact_date,
    to_utc_date,
)
from nightmart.functions.measures import nullable_sums
from nightmart.operators.combine import stack
from nightmart.operators.joins import broadcast_if_small, semi_join, anti_join
from nightmart.operators.ranking import top_k_per_group
from nightmart.plans.web_refresh import DailyWebTable
from nightmart.sources.ledger import BatchLedger
from nightmart.sources.schemas import INPUT_SCHEMAS, conform_to_schema
from nightmart.sources.scratch import cached
from nightmart.sources.warehouse import Warehouse
from nightmart.streaming.job import StreamJob
from nightmart.web.daily import COUNTED_COLUMNS
from nightmart.web.events import VISITOR_KEYS, flatten

VISITS_SCHEMA = """client_id STRING, user_pseudo_id STRING, started_at TIMESTAMP, ended_at TIMESTAMP,
    events BIGINT, purchases BIGINT"""


class DailyWebStream(StreamJob):
    """Maintains exact daily web totals. Each micro-batch is one incremental load of the table."""

    name = "daily_web"
    feeds = ("web_events",)

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self._table = DailyWebTable(warehouse, "live/daily_web")

    def prepare(self, events: DataFrame) -> DataFrame:
        # A micro-batch is opaque to the optimizer, so prune columns before foreachBatch.
        return flatten(events).select(COUNTED_COLUMNS)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.apply(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._table.read().drop("date")


class EventDedupStream(StreamJob):
    """Deduplicates events, no matter how often or how late they are redelivered.

    Duplicates have the same day, so a micro-batch is compared only with earlier batches' rows for
    the days it contains. They also have the same `tag`, a hash of visitor, time and event name. A
    row with a unique tag is therefore new and is written without a shuffle. Only the remaining
    rows are shuffled and compared by a fingerprint of their full content.
    """

    name = "event_dedup"
    feeds = ("web_events",)

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        schema = f"{INPUT_SCHEMAS['web_events']}, fingerprint BINARY, day DATE"
        self.events = BatchLedger(
            warehouse, "live/unique_events", schema, day="day", gathers=False
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        return events.withColumn("day", parse_compact_date("event_date"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        tag = xxhash64(*VISITOR_KEYS, "event_date", "event_timestamp", "event_name")
        incoming = batch_df.withColumn("tag", tag)
        # Every scan of a micro-batch reads all its columns, so cache this narrow projection.
        with cached(incoming.select("day", "tag")) as batch_keys:
            existing = (
                self.events.near(batch_keys)
                .filter(col("batch") < batch_id)
                .withColumn("tag", tag)
            )
            tag_counts = (
                stack([batch_keys.select("tag"), existing.select("tag")])
                .groupBy("tag")
                .count()
            )
            with cached(tag_counts.filter("count > 1").select("tag")) as duplicate_tags:
                self.events.record(
                    _deduplicate_events(
                        incoming, existing, broadcast_if_small(duplicate_tags)
                    ),
                    batch_id,
                )

    def result(self) -> DataFrame:
        return self.events.read().select(
            "client_id",
            "event_date",
            "event_timestamp",
            "event_name",
            "user_pseudo_id",
            "ecommerce.transaction_id",
            col("ecommerce.purchase_revenue_in_usd").alias("purchase_revenue"),
        )


class VisitSessionizationStream(StreamJob):
    """Sessionizes each visitor's events into visits, split on gaps longer than `gap_minutes`.

    Visits are partitioned by UTC day and split at midnight, so even a late micro-batch rewrites
    only its own days and re-sessionizes only its own visitors. The few visit fragments near
    midnight are merged on read.
    """

    name = "visits"
    feeds = ("web_events",)

    def __init__(self, warehouse: Warehouse, gap_minutes: int = 30):
        super().__init__(warehouse)
        self._pause = gap_minutes * MICROS_PER_MINUTE
        schema = f"{VISITS_SCHEMA}, batch BIGINT, day DATE"
        self._visits = warehouse.table("live/visits", schema, day=col("day"))

    def prepare(self, events: DataFrame) -> DataFrame:
        valid_events = events.filter(
            "user_pseudo_id IS NOT NULL AND event_timestamp IS NOT NULL"
        )
        return valid_events.selectExpr(
            *VISITOR_KEYS, "event_timestamp", "event_name = 'purchase' AS is_purchase"
        ).withColumn("day", to_utc_date("event_timestamp"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        visitor_day_keys = [*VISITOR_KEYS, "day"]

        def merge_visits(existing: DataFrame) -> DataFrame:
            # Merged visits record their batch ID, so replaying a batch does not double count.
            unapplied = anti_join(
                intervals, existing.filter(existing.batch == batch_id), visitor_day_keys
            )
            affected = stack(
                [semi_join(existing, intervals, visitor_day_keys), unapplied]
            )
            merged = self._join_up(affected, visitor_day_keys).withColumn(
                "batch", lit(batch_id)
            )
            return stack([anti_join(existing, intervals, visitor_day_keys), merged])

        with cached(self._stretches(batch_df)) as intervals:
            self._visits.revise(merge_visits, self._visits.partitions_of(intervals))

    def result(self) -> DataFrame:
        fragments = self._visits.read()
        midnight = unix_date("day").cast("long") * MICROS_PER_DAY
        near_midnight = (unix_micros("started_at") - midnight <= self._pause) | (
            midnight + MICROS_PER_DAY - unix_micros("ended_at") <= self._pause
        )
        merged = self._join_up(fragments.filter(near_midnight), VISITOR_KEYS)
        return conform_to_schema(
            stack([fragments.filter(~near_midnight), merged]), VISITS_SCHEMA
        )

    def _stretches(self, events: DataFrame) -> DataFrame:
        """Pre-aggregate events into time buckets as wide as the inactivity gap.

        A visitor's events in one bucket always share a visit, so even a high-volume visitor
        such as a crawler is reduced to one row per bucket.
        """
        time_bucket = expr(
            f"unix_micros(event_timestamp) - pmod(unix_micros(event_timestamp), {self._pause})"
        )
        return events.groupBy(*VISITOR_KEYS, "day", time_bucket.alias("slot")).agg(
            F.min("event_timestamp").alias("started_at"),
            F.max("event_timestamp").alias("ended_at"),
            count("*").alias("events"),
            count_if("is_purchase").alias("purchases"),
        )

    def _join_up(self, intervals: DataFrame, keys: list[str]) -> DataFrame:
        """Merge each group's intervals that overlap or are at most the inactivity gap apart."""
        window = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
        max_prior_end = F.max("ended_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_visit = (
            unix_micros("started_at") - unix_micros(max_prior_end) > self._pause
        )
        return (
            intervals.withColumn("after_pause", is_new_visit)
            .withColumn("visit", count_if("after_pause").over(window))
            .groupBy(*keys, "visit")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                *nullable_sums("events", "purchases"),
            )
        )


def _deduplicate_events(
    incoming: DataFrame, existing: DataFrame, duplicate_tags: DataFrame
) -> DataFrame:
    """Return the earliest export of each event not in `existing`, with its `fingerprint`."""
    fingerprint = _event_fingerprint(incoming.drop("tag"))
    unique = anti_join(incoming, duplicate_tags, ["tag"]).withColumn(
        "fingerprint", fingerprint
    )
    candidates = semi_join(incoming, duplicate_tags, ["tag"]).withColumn(
        "fingerprint", fingerprint
    )
    earliest = top_k_per_group(
        candidates, ["fingerprint"], ["exported_at"], 1, "delivery"
    ).drop("delivery")
    existing_candidates = semi_join(existing, duplicate_tags, ["tag"])
    return unique.unionByName(
        earliest.join(existing_candidates, "fingerprint", "left_anti")
    )


def _event_fingerprint(events: DataFrame) -> Column:
    """Return a SHA-256 hash of every column except `exported_at`.

    Serializing to JSON distinguishes null from empty values and preserves element order.
    """
    params = col("event_params")
    normalized_params = transform(
        params, lambda param: _normalize_negative_zero(param, "value", "double_value")
    )
    has_zero = array_contains("event_params.value.double_value", 0.0)
    fields = {name: col(name) for name in events.columns if name != "exported_at"} | {
        "event_timestamp": unix_micros("event_timestamp"),
        "ecommerce": _normalize_negative_zero(
            col("ecommerce"), "purchase_revenue_in_usd"
        ),
        "event_params": when(has_zero, normalized_params).otherwise(params),
    }
    event = F.struct(*(value.alias(name) for name, value in fields.items()))
    return unhex(sha2(to_json(event, {"ignoreNullFields": "true"}), 256))


def _normalize_negative_zero(struct: Column, *path: str) -> Column:
    """Convert a nested -0.0 to 0.0 by adding zero. They compare equal but serialize differently."""
    return struct.withField(".".join(path), reduce(getitem, path, struct) + 0.0)
