"""Test sketch-based approximate counts and quantiles against exact results."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from nightmart.catalog import load_sql
from nightmart.web import queries, sketches
from tests.support import collect_sorted_rows, run_sql

DATASETS = ["sample", "awkward"]


def query_exact_rows(query_name: str, data_dir) -> list[tuple]:
    return collect_sorted_rows(run_sql(load_sql(query_name), data_dir))


def assert_errors_within_tolerance(errors: list[tuple[int, int]]) -> None:
    """Assert that the error in each (error, exact count) pair is within tolerance for that count."""
    assert all(
        abs(error) <= max(0.15 * exact_count, 5) for error, exact_count in errors
    )
    assert sum(
        abs(error) > max(0.05 * exact_count, 2) for error, exact_count in errors
    ) <= 0.01 * len(errors)
    assert all(error == 0 for error, exact_count in errors if exact_count == 0)


@pytest.mark.parametrize("tables", DATASETS)
def test_daily_users_and_sessions(spark, folders, tables):
    approx_rows = collect_sorted_rows(
        queries.approx_web_analytics(spark, str(folders[tables]))
    )
    exact_rows = query_exact_rows("exact_daily_traffic", folders[tables])
    assert [row[:5] for row in approx_rows] == [row[:5] for row in exact_rows]
    for col_idx in (5, 6):
        assert_errors_within_tolerance(
            [
                (got[col_idx] - want[col_idx], want[col_idx])
                for got, want in zip(approx_rows, exact_rows)
            ]
        )


@pytest.mark.parametrize("tables", DATASETS)
def test_rolling_reach(spark, folders, tables):
    approx_rows = collect_sorted_rows(
        queries.rolling_reach(spark, str(folders[tables]))
    )
    exact_rows = query_exact_rows("exact_reach", folders[tables])
    assert [row[:4] for row in approx_rows] == [row[:4] for row in exact_rows]
    assert_errors_within_tolerance(
        [(got[4] - want[4], want[4]) for got, want in zip(approx_rows, exact_rows)]
    )


@pytest.mark.parametrize("tables", DATASETS)
def test_order_value_quantiles(spark, folders, tables):
    approx_rows = collect_sorted_rows(
        queries.order_value_quantiles(spark, str(folders[tables]))
    )
    exact_rows = query_exact_rows("sorted_order_values", folders[tables])
    for got, (client_id, medium, order_values) in zip(
        approx_rows, exact_rows, strict=True
    ):
        count = len(order_values)
        assert got[:5] == (client_id, medium, count, order_values[0], order_values[-1])
        for estimate, quantile in zip(got[5:], (0.5, 0.9, 0.99)):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            assert (
                estimate
                in order_values[min_rank - 1 : math.ceil((quantile + 0.005) * count)]
            )


@pytest.mark.parametrize("tables", DATASETS)
def test_audience_overlap(spark, folders, tables):
    approx_rows = collect_sorted_rows(
        queries.channel_audience_overlap(spark, str(folders[tables]))
    )
    exact_rows = query_exact_rows("exact_audience_overlap", folders[tables])
    assert [row[:3] for row in approx_rows] == [row[:3] for row in exact_rows]
    for col_idx in (3, 4):
        assert_errors_within_tolerance(
            [
                (got[col_idx] - want[col_idx], want[3])
                for got, want in zip(approx_rows, exact_rows)
            ]
        )


def test_sketches_stay_compact_and_accurate_at_high_cardinality(spark):
    events_df = spark.range(600_000).selectExpr(
        "'c' AS client_id",
        "'session_start' AS event_name",
        "string(id % 400000) AS user_pseudo_id",
        "if(id < 300000, 'ad', 'mail') AS channel",
        "date_add(DATE '2021-01-01', int(id div 300000)) AS source_date",
    )
    daily_sketches_df = sketches.build_daily_visitor_sketches(events_df)
    first_reach, second_reach = collect_sorted_rows(
        sketches.estimate_rolling_reach(daily_sketches_df), "approx_visitors"
    )
    overlap = sketches.estimate_audience_overlap(events_df).first()

    assert daily_sketches_df.agg(F.max(length("visitors"))).first()[0] < 20_000
    assert (*first_reach, *second_reach) == pytest.approx((300_000, 400_000), rel=0.05)
    assert overlap[-2:] == pytest.approx((400_000, 200_000), abs=20_000)
