"""Fault-injection jobs that verify storage stays consistent after a failure."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    col,
    count,
    lit,
    monotonically_increasing_id,
)

from nightmart.functions.measures import nullable_sums
from nightmart.functions.money import cast_decimals_to_double, to_money_decimal
from nightmart.operators.combine import stack
from nightmart.sources.feeds import load_feed
from nightmart.sources.raw import raw_table
from nightmart.sources.schemas import ADS, BOOKINGS
from nightmart.sources.warehouse import Warehouse

_INJECTED_FAILURE_MESSAGE = "the drill broke this write off"


class InjectedFailure(RuntimeError):
    """Raised to simulate a job failure between two steps."""


class _FaultInjectingWarehouse(Warehouse):
    """A warehouse whose write tasks fail on the first newly loaded row."""

    def swap_in(self, name: str, df: DataFrame, column: str) -> None:
        if "origin" in df.columns:
            # The nondeterministic row ID stops the optimizer from pushing the assertion into a
            # stage before the write.
            is_new = (col("origin") == "loaded") & (monotonically_increasing_id() >= 0)
            df = df.filter(assert_true(~is_new, _INJECTED_FAILURE_MESSAGE).isNull())
        super().swap_in(name, df, column)


def load_with_write_failure(
    records: DataFrame, category: str, warehouse: Warehouse
) -> None:
    """Load feed records into a table, injecting a mid-write failure and suppressing that error."""
    try:
        load_feed(
            records,
            None,
            category,
            _FaultInjectingWarehouse(warehouse.spark, warehouse.root),
        )
    except (Py4JJavaError, PySparkException) as error:
        if _INJECTED_FAILURE_MESSAGE not in str(error):
            raise


def summarize_feed_tables(warehouse: Warehouse) -> DataFrame:
    """Re-read each ad and booking table and return its row count, total amount and latest date."""

    def summarize_category(category: str, amount_col: str) -> DataFrame:
        group_cols = [lit(category).alias("source_category"), "client_id", "table_name"]
        agg_exprs = [
            count("*").alias("row_count"),
            *nullable_sums(amount=to_money_decimal(amount_col)),
        ]
        raw_df = raw_table(warehouse, category).read()
        return raw_df.groupBy(group_cols).agg(
            *agg_exprs, F.max("source_date").alias("last_date")
        )

    return cast_decimals_to_double(
        stack(
            [
                summarize_category(ADS, "spend"),
                summarize_category(BOOKINGS, "booking_revenue"),
            ]
        )
    )
