"""Test audits against hand-computed results, and the auxiliary tables that jobs write."""

import re
from dataclasses import replace
from datetime import date
from functools import partial
from unittest.mock import patch

import pytest
from pyspark.sql.functions import spark_partition_id

from nightmart.catalog import discover_queries
from nightmart.marts.calendar import SCORECARD
from nightmart.plans.transform import transform
from nightmart.quality.freshness import compute_table_backlog
from nightmart.run import DEFAULT_RUN
from nightmart.session import run_in_parallel
from nightmart.sources.inputs import DailyTables
from nightmart.sources.schemas import ADS, BOOKINGS, WEB
from nightmart.sources.warehouse import Warehouse
from nightmart.web.audits import audit_lost_session_ids
from nightmart.web.sketches import estimate_audience_overlap
from tests.support import make_input_df, collect_sorted_rows

QUERIES = discover_queries()


def test_backlog_is_not_truncated_and_ignores_future_dated_rows(spark):
    dates_by_table = {
        "ahead": [date(2021, 1, 29), date(2021, 2, 3)],
        "current": [date(2021, 1, 31)],
        "neglected": [date(2020, 1, 31)],
        "undated": [None],
    }
    rows = [
        {"table_name": name, "source_date": day}
        for name, dates in dates_by_table.items()
        for day in dates
    ]
    source_tables_df = make_input_df(
        spark,
        "source_tables",
        *({"table_name": name} for name in dates_by_table),
        source_category=ADS,
    )
    daily_tables = DailyTables(
        make_input_df(spark, WEB),
        make_input_df(spark, ADS, *rows),
        make_input_df(spark, BOOKINGS),
    )
    backlog_df = compute_table_backlog(source_tables_df, daily_tables, DEFAULT_RUN)

    assert collect_sorted_rows(
        backlog_df, "table_name", "pull_from", "pull_to", "days_to_pull"
    ) == [
        ("ahead", date(2021, 1, 30), date(2021, 1, 31), 2),
        ("current", None, None, 0),
        ("neglected", date(2020, 2, 1), date(2021, 1, 31), 366),
        ("undated", date(2020, 11, 1), date(2021, 1, 31), 92),
    ]


def test_session_counts_as_lost_only_if_all_ids_are_strings(spark):
    session_ids = [{"int_value": 1}, *({"string_value": text} for text in "122"), {}]
    events = (
        {"event_params": [{"key": "ga_session_id", "value": value}]}
        for value in session_ids
    )
    audit_df = audit_lost_session_ids(
        make_input_df(spark, "web_events", *events, user_pseudo_id="a")
    )
    assert collect_sorted_rows(
        audit_df, "without_id", "sent_as_text", "sessions_lost"
    ) == [(4, 3, 1)]


def test_single_client_channel_pairs_are_complete_and_spread_across_partitions(spark):
    session_starts_df = spark.range(2_000).selectExpr(
        "'c' AS client_id",
        "'session_start' AS event_name",
        "string(id % 2) AS user_pseudo_id",
        "string(id) AS channel",
    )
    partition_counts_df = (
        estimate_audience_overlap(session_starts_df)
        .groupBy(spark_partition_id())
        .count()
    )
    partition_sizes = [size for _, size in partition_counts_df.collect()]
    assert (
        sum(partition_sizes) == 1_999_000
        and max(partition_sizes) < sum(partition_sizes) / 4
    )


def test_every_model_writes_accuracy_metrics(spark, folders, warehouse):
    query_by_model = {
        "booking_rates": "booking_forecast",
        "no_shows": "no_show_model",
        "propensity": "purchase_propensity",
        "spend_limits": "learned_spend_limits",
    }
    training_jobs = (
        partial(QUERIES[query], spark, str(folders["sample"]))
        for query in query_by_model.values()
    )
    with patch.object(Warehouse, "scratch", return_value=warehouse):
        run_in_parallel(spark, *training_jobs)

    for model in query_by_model:
        metrics = spark.read.parquet(
            warehouse.path(f"models/{model}/accuracy")
        ).collect()
        assert metrics and all(None not in row for row in metrics), model
