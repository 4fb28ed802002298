"""Append-only tables written in numbered batches."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from nightmart.functions.dates import (
    collect_distinct_dates,
    is_in_dates,
    truncate_to_month,
)
from nightmart.operators.joins import semi_join
from nightmart.sources.schemas import conform_to_schema
from nightmart.sources.scratch import cached
from nightmart.sources.warehouse import Table, Warehouse

NUM_CLIENT_BUCKETS = 16


def client_bucket() -> Column:
    """Return the client's hash bucket, for tables read and rewritten by client rather than date."""
    return pmod(xxhash64("client_id"), lit(NUM_CLIENT_BUCKETS)).cast("int")


@dataclass(frozen=True)
class BatchLedger:
    """A table whose rows are tagged with a batch ID, so that replaying a batch replaces it.

    It is partitioned by month if a `day` column is given, and otherwise by client bucket. Batches
    are assigned round-robin to `slots` directories, and each is merged with its slot's existing rows
    in the partitions it touches. This keeps the file count bounded however long a stream runs.
    """

    warehouse: Warehouse
    name: str
    schema: str
    day: str | None = None
    slots: int = 32
    gathers: bool = True
    """Whether to shuffle rows into a few sorted files, or write them without a shuffle."""

    def record(self, df: DataFrame, batch_id: int) -> None:
        slot = self._table(f"{self.name}/slot={batch_id % self.slots}")
        if not self.gathers:
            slot = slot.unshuffled()
        batch_df = conform_to_schema(df, self.schema).withColumn(
            "batch", lit(batch_id).cast("long")
        )
        if not slot.exists():
            slot.replace(batch_df)
            return
        with cached(batch_df):
            slot.revise(
                lambda existing: existing.filter(existing.batch != batch_id)
                .drop(slot.column)
                .unionByName(batch_df),
                slot.partitions_of(batch_df),
            )

    def read(self) -> DataFrame:
        """Return all rows, with their batch ID in the `batch` column."""
        return self._table(self.name, ", slot INT").read()

    def near(self, df: DataFrame) -> DataFrame:
        """Return the stored rows for the dates in `df`, or for its client buckets if `day` is unset."""
        if self.day is None:
            buckets = df.select(client_bucket()).distinct().collect()
            return self.read().filter(
                col("bucket").isin([bucket for (bucket,) in buckets])
            )
        days = collect_distinct_dates(df, self.day)
        months = {day and day.replace(day=1) for day in days}
        return self.read().filter(
            is_in_dates("month", months) & is_in_dates(self.day, days)
        )

    def affected_by(self, batch_id: int, keys: Sequence[str]) -> DataFrame:
        """Return a batch's rows and all others with the same keys: the client, and `day` if set."""
        in_batch = col("batch") == batch_id
        batch_df = self.read().filter(in_batch & (col("slot") == batch_id % self.slots))
        other_batches = self.near(batch_df).filter(~in_batch)
        return batch_df.unionByName(semi_join(other_batches, batch_df, keys))

    def _table(self, name: str, extra_columns: str = "") -> Table:
        schema = f"{self.schema}, batch BIGINT{extra_columns}"
        if self.day is None:
            return self.warehouse.table(
                name, f"{schema}, bucket INT", bucket=client_bucket()
            )
        return self.warehouse.table(
            name, f"{schema}, month DATE", month=truncate_to_month(self.day)
        )
