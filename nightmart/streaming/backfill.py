"""Replay historical data through a streaming job to populate its tables before it goes live."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, percentile_approx

from nightmart.session import run_in_parallel, written_unsorted
from nightmart.sources.inputs import InputTables
from nightmart.streaming.job import StreamJob

# Numeric expressions that sort each feed's rows by arrival. The daily tables have no ingestion
# time, so each client's table is assigned a deterministic lag of up to two weeks.
_LAGGED_DAY_EXPR = (
    "coalesce(unix_date(source_date), 0) + pmod(hash(client_id, table_name), 15)"
)
ARRIVAL_ORDER = {
    "web_events": "unix_micros(exported_at)",
    "feed_records": "record_id",
    "ad_restatements": "restatement_id",
    "run_reports": "run_id",
    "web_analytics": _LAGGED_DAY_EXPR,
    "ad_platform": _LAGGED_DAY_EXPR,
    "booking_system": _LAGGED_DAY_EXPR,
}

INBOX_DIR = "inbox"
_STAGING_DIR = "_backfill"


def backfill(job: StreamJob, inputs: InputTables, deliveries: int = 3) -> DataFrame:
    """Replay the job's feeds in `deliveries` batches through its warehouse's `inbox` directory.

    The job stops after each batch and resumes from its checkpoint for the next. It can keep
    consuming the same inbox afterwards. Returns the job's result.
    """
    warehouse = job.warehouse

    def stage_feed(feed: str) -> None:
        batched_df = _assign_batch_numbers(
            inputs[feed], ARRIVAL_ORDER[feed], deliveries
        )
        with written_unsorted(batched_df) as df:
            df.write.parquet(
                warehouse.path(f"{_STAGING_DIR}/{feed}"), partitionBy="delivery"
            )
        warehouse.mark(f"{INBOX_DIR}/{feed}/_OPEN")

    run_in_parallel(inputs.spark, *(partial(stage_feed, feed) for feed in job.feeds))
    for batch_number in range(deliveries):
        for feed in job.feeds:
            batch_dir = f"{feed}/delivery={batch_number}"
            if warehouse.find(f"{_STAGING_DIR}/{batch_dir}"):
                warehouse.hand_over(
                    f"{_STAGING_DIR}/{batch_dir}", f"{INBOX_DIR}/{batch_dir}"
                )
        job.catch_up(warehouse.path(INBOX_DIR))
    return job.result()


def _assign_batch_numbers(df: DataFrame, order_expr: str, deliveries: int) -> DataFrame:
    """Add a `delivery` column that splits rows by arrival order into roughly equal batches."""
    arrival = expr(order_expr)
    quantiles = [i / deliveries for i in range(1, deliveries)]
    bounds = (
        df.agg(percentile_approx(arrival, quantiles, 100)).first()[0]
        if quantiles
        else []
    )
    batch_number = sum(
        ((arrival > bound).cast("int") for bound in bounds or []), lit(0)
    )
    return df.withColumn("delivery", batch_number)
