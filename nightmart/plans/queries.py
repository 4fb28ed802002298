"""Named queries that run a job end to end in a scratch warehouse and summarize its output."""

from dataclasses import replace
from datetime import timedelta
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from nightmart.alerts.dispatch import AlertDispatcher
from nightmart.functions.measures import nullable_sums
from nightmart.functions.money import to_money_decimal
from nightmart.marts.calendar import CLIENT_KEY, PERFORMANCE, RECONCILIATION, SCORECARD
from nightmart.marts.store import MartStore
from nightmart.operators.combine import combine_summaries, stack, zero_fill
from nightmart.plans.drills import (
    InjectedFailure,
    summarize_feed_tables,
    load_with_write_failure,
)
from nightmart.plans.offboarding import (
    CLIENT_DATA_TABLES,
    count_live_and_archived_rows,
    offboard,
)
from nightmart.plans.reconciliation_refresh import IncrementalReconciliation
from nightmart.plans.transform import transform
from nightmart.plans.web_refresh import DailyWebTable
from nightmart.run import DEFAULT_RUN, Run
from nightmart.session import run_in_parallel
from nightmart.sources.inputs import InputTables
from nightmart.sources.namespaces import NamespaceCatalog
from nightmart.sources.restatements import apply_latest_pulls
from nightmart.sources.schemas import ADS, CATEGORIES, WEB, conform_to_schema
from nightmart.sources.scratch import materialize
from nightmart.sources.warehouse import Warehouse
from nightmart.web.events import flatten, event_date_between

_RERUN_STATE_SCHEMA = """client_id STRING, runs BIGINT, performance_rows BIGINT, flagged_rows BIGINT,
    total_spend DOUBLE, window_spend DOUBLE, failed_checks STRING, run_status STRING"""


def build_marts(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Build the marts that each client's sources support and report which were built or skipped."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    _run_transform(inputs, warehouse, run)
    return MartStore(warehouse).inventory(inputs["deployments"])


def refresh_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ad restatements to the reconciliation mart and return the changed rows."""
    inputs = InputTables(spark, data_dir)
    sources = inputs[ADS], inputs[WEB], inputs["deployments"]
    mart = IncrementalReconciliation(Warehouse.scratch(spark))
    mart.rebuild(*sources)
    return mart.refresh(*sources, inputs["ad_restatements"])


def incremental_web_refresh(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN, num_prior_runs: int = 3
) -> DataFrame:
    """Build the daily web table by replaying recent nightly loads, batched by event export time."""
    events = flatten(
        InputTables(spark, data_dir)["web_events"].filter(
            event_date_between(run.first_day, run.yesterday)
        )
    )
    cutoffs = (
        run.scheduled_at - timedelta(days=days_ago)
        for days_ago in range(num_prior_runs, 0, -1)
    )
    cutoff_filters = [
        lit(False),
        *(col("exported_at") <= cutoff for cutoff in cutoffs),
        lit(True),
    ]
    table = DailyWebTable(Warehouse.scratch(spark))
    for load_id, (previous_filter, current_filter) in enumerate(
        pairwise(cutoff_filters)
    ):
        table.apply(events.filter(current_filter & ~previous_filter), load_id)
    return table.read_with_loads()


def _run_transform(inputs: InputTables, warehouse: Warehouse, run: Run) -> DataFrame:
    return transform(
        inputs["deployments"], inputs["source_tables"], inputs.daily(), warehouse, run
    )
