"""Detect stale sources and missing days that a category's latest date would mask."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, lag

from nightmart.operators.combine import stack
from nightmart.operators.joins import add_group_aggregates
from nightmart.run import Run
from nightmart.sources.audit import table_volumes
from nightmart.sources.inputs import DailyTables

_TABLE_KEYS = ["client_id", "table_name", "source_category"]


def compute_source_freshness(source_tables: DataFrame, daily: DailyTables) -> DataFrame:
    """Return each source's latest date and its lag behind the freshest source in its category."""
    sources = (
        table_volumes(source_tables, daily)
        .groupBy("client_id", "source_name", "source_category")
        .agg(F.max("max_date").alias("max_date"))
    )
    return add_group_aggregates(
        sources,
        ["client_id", "source_category"],
        F.max("max_date").alias("category_max_date"),
    ).withColumn("days_behind", datediff("category_max_date", "max_date").cast("long"))


def compute_table_backlog(
    source_tables: DataFrame, daily: DailyTables, run: Run
) -> DataFrame:
    """Return the date range to pull to bring each source table up to yesterday.

    `max_date` ignores dates after yesterday, since future-dated rows do not fill a gap. A table
    with no `max_date` needs a backfill of the run's full history. The bounds are null if the table
    is up to date.
    """
    yesterday = f"DATE '{run.yesterday}'"
    next_day = f"coalesce(date_add(max_date, 1), DATE '{run.first_day}')"
    daily_history = daily.each(lambda df: df.filter(f"source_date <= {yesterday}"))
    return table_volumes(source_tables, daily_history).selectExpr(
        *_TABLE_KEYS,
        "max_date",
        f"if({next_day} <= {yesterday}, {next_day}, NULL) AS pull_from",
        f"if(pull_from IS NULL, NULL, {yesterday}) AS pull_to",
        "CAST(coalesce(datediff(pull_to, pull_from) + 1, 0) AS BIGINT) AS days_to_pull",
    )


def source_gaps(source_tables: DataFrame, daily: DailyTables, run: Run) -> DataFrame:
    """Return each range of missing days between a source table's first date and yesterday.

    A table with no dated rows yields a single trailing gap with null bounds.
    """
    today = f"DATE '{run.run_date}'"
    # Add a sentinel row dated today for each source table. The gap before it is the trailing gap.
    sentinel_df = source_tables.selectExpr(*_TABLE_KEYS, f"{today} AS source_date")
    dates_df = stack(
        [daily.source_dates().filter(f"source_date < {today}"), sentinel_df]
    ).distinct()
    table_window = Window.partitionBy(*_TABLE_KEYS)
    return (
        dates_df.withColumn(
            "seen_before", lag("source_date").over(table_window.orderBy("source_date"))
        )
        .withColumn("last_day", F.max("source_date").over(table_window))
        .filter(f"last_day = {today}")
        .filter(
            f"coalesce(datediff(source_date, seen_before) > 1, source_date = {today})"
        )
        .selectExpr(
            *_TABLE_KEYS,
            "date_add(seen_before, 1) AS gap_start",
            "if(seen_before IS NULL, NULL, date_sub(source_date, 1)) AS gap_end",
            "CAST(datediff(source_date, seen_before) - 1 AS BIGINT) AS missing_days",
            f"source_date = {today} AS is_trailing",
        )
    )
