"""Event log partitioned by day, so a date range scan reads only the matching files."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from nightmart.functions.dates import parse_compact_date
from nightmart.sources.schemas import INPUT_SCHEMAS
from nightmart.sources.warehouse import Warehouse
from nightmart.web.events import event_date_between

INVALID_DATE_SHARD = "unreadable"


class EventShards:
    """Daily shards of nested events. Events with an invalid date go to a dedicated shard."""

    def __init__(self, warehouse: Warehouse):
        self._table = warehouse.table(
            "raw/event_shards",
            f"{INPUT_SCHEMAS['web_events']}, unreadable_date STRING",
            event_date=col("event_date"),
        )

    def replace(self, events: DataFrame) -> None:
        """Overwrite all shards in one pass, preserving invalid dates in `unreadable_date`."""
        raw_date = col("event_date")
        is_valid_date = parse_compact_date("event_date").isNotNull()
        self._table.replace(
            events.withColumns(
                {
                    "event_date": when(is_valid_date, raw_date).otherwise(
                        INVALID_DATE_SHARD
                    ),
                    "unreadable_date": when(~is_valid_date, raw_date),
                }
            )
        )

    def scan(self, start_date: date, end_date: date) -> DataFrame:
        """Return the events in an inclusive date range."""
        return (
            self._table.read()
            .filter(event_date_between(start_date, end_date))
            .drop("unreadable_date")
        )

    def set_aside(self) -> DataFrame:
        """Return the events with an invalid date, which `scan` never returns."""
        return self._table.read().filter(col("event_date") == INVALID_DATE_SHARD)


def summarize_shards(events: DataFrame) -> DataFrame:
    """Return event, purchase and parameter counts and the time range per client and shard."""
    return events.groupBy("client_id", "event_date").agg(
        expr("count(*) AS events"),
        expr("count_if(event_name = 'purchase') AS purchases"),
        expr("sum(coalesce(array_size(event_params.key), 0)) AS params"),
        expr("min(event_timestamp) AS first_event_at"),
        expr("max(event_timestamp) AS last_event_at"),
    )
