"""Incremental refresh of the daily web table, without reprocessing old events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from nightmart.marts.days import SOURCE_DAY_KEY
from nightmart.operators.joins import add_group_aggregates
from nightmart.sources.ledger import BatchLedger
from nightmart.sources.schemas import conform_to_schema
from nightmart.sources.warehouse import Warehouse
from nightmart.web.daily import (
    DAILY_WEB,
    DAY_LABELS,
    SESSION_DAYS,
    merge_session_days,
    roll_up_days,
    session_days,
)


class DailyWebTable:
    """Exact daily web totals, partitioned by date and refreshed one numbered load at a time.

    Distinct counts are not additive, so each load records its sessions in a ledger, from which the
    affected rows are re-aggregated. Both writes are idempotent, so a load that was interrupted at
    any point can be retried.
    """

    def __init__(self, warehouse: Warehouse, name: str = "raw/daily_web"):
        schema = f"{DAILY_WEB}, load INT"
        self._days = warehouse.table(name, schema, source_date=col("source_date"))
        self._sessions = BatchLedger(
            warehouse, f"{name}_sessions", SESSION_DAYS, day="source_date"
        )

    def apply(self, flat_events: DataFrame, load: int) -> None:
        """Apply a load of events unless already marked as applied. Late events are always accepted."""
        warehouse = self._days.warehouse
        marker_path = f"_applied/{self._days.name}/{load}"
        if warehouse.find(marker_path):
            return
        self._sessions.record(
            session_days(flat_events.filter("source_date IS NOT NULL")), load
        )
        updates_df = roll_up_days(
            merge_session_days(self._sessions.affected_by(load, DAY_LABELS))
        )
        self._days.upsert(updates_df.withColumn("load", lit(load)), DAY_LABELS)
        warehouse.mark(marker_path)

    def read(self) -> DataFrame:
        """Return the daily web totals."""
        return conform_to_schema(self._days.read(), DAILY_WEB)

    def read_with_loads(self) -> DataFrame:
        """Return the daily totals with `last_load`, the latest load with events for the client day."""
        df = add_group_aggregates(
            self._days.read(), SOURCE_DAY_KEY, F.max("load").alias("last_load")
        )
        return conform_to_schema(df, f"{DAILY_WEB}, last_load INT")
