"""Test the marts on small inputs with hand-calculated expected results."""

from datetime import date, timedelta

import pytest

from nightmart.marts.calendar import (
    FUNNEL,
    PERFORMANCE,
    RECONCILIATION,
    SCORECARD,
    build_client_calendar,
)
from nightmart.marts.derive import DerivedMarts
from nightmart.marts.reconciliation import classify_discrepancy
from nightmart.run import Run
from nightmart.sources.inputs import DailyTables
from nightmart.sources.schemas import ADS, BOOKINGS, CATEGORIES, WEB
from nightmart.sources.scratch import materialize
from nightmart.web.events import flatten
from tests.support import make_input_df, collect_sorted_rows

DAY = date(2021, 3, 10)
WEB_ROW = {
    "campaign": "Spring",
    "sessions": 80,
    "purchases": 20,
    "purchase_revenue": 700.0,
}
AD_ROW = {
    "platform": "search",
    "campaign_name": "spring sale",
    "matched_ga4_campaign": "SPRING",
    "impressions": 5000,
    "clicks": 90,
    "spend": 300.0,
    "platform_reported_conversions": 23,
}
BOOKING_ROW = {
    "appointments_booked": 7,
    "appointments_completed": 6,
    "no_shows": 1,
    "booking_revenue": 500.0,
}


def build_test_marts(
    spark, web=(), ads=(), bookings=(), listed=CATEGORIES, **deployment_overrides
) -> DerivedMarts:
    table_rows = zip(CATEGORIES, (web, ads, bookings))
    daily_tables = DailyTables(
        *(
            make_input_df(spark, name, *rows, source_date=DAY)
            for name, rows in table_rows
        )
    )
    calendar_df = build_client_calendar(
        make_input_df(
            spark, "deployments", {"date_shift": False} | deployment_overrides
        ),
        make_input_df(
            spark, "source_tables", *({"source_category": name} for name in listed)
        ),
        daily_tables,
        Run(date(2024, 1, 1)),
    )
    return DerivedMarts(daily_tables, materialize(calendar_df))


def test_builds_marts_from_one_row_per_source(spark):
    marts = build_test_marts(spark, [WEB_ROW], [AD_ROW], [BOOKING_ROW])
    window_start = DAY - timedelta(days=27)

    assert collect_sorted_rows(marts[PERFORMANCE]) == [
        ("c", DAY, "search", "spring sale", 300, 90, 5000, 80, 20, 700, 23, 15, 2.3333)
    ]
    assert collect_sorted_rows(marts[RECONCILIATION]) == [
        ("c", DAY, "search", 20, 23, 3, 15, "normal", True)
    ]
    assert collect_sorted_rows(marts[FUNNEL]) == [
        ("c", DAY, 300, 80, 7, 6, 1, 500, 42.86, 1.6667)
    ]
    assert collect_sorted_rows(marts[SCORECARD]) == [
        ("c", 28, window_start, DAY, 300, 90, 5000, 80, 20, 700, 23, 42.86, 0.1429, 1)
    ]


def test_campaign_case_variants_do_not_duplicate_spend(spark):
    web_rows = [
        WEB_ROW,
        WEB_ROW | {"campaign": "spring"},
        WEB_ROW | {"campaign": "spring "},
    ]
    performance_df = build_test_marts(spark, web_rows, [AD_ROW])[PERFORMANCE]
    assert collect_sorted_rows(performance_df, "spend", "ga4_purchases", "cpa") == [
        (300, 40, 7.5)
    ]


def test_unmatched_ad_has_zero_revenue_and_null_ratios(spark):
    web_rows = [WEB_ROW | {"campaign": None}]
    ad_rows = [AD_ROW | {"matched_ga4_campaign": None}]
    performance_df = build_test_marts(spark, web_rows, ad_rows)[PERFORMANCE]
    assert collect_sorted_rows(
        performance_df, "spend", "ga4_revenue", "cpa", "roas"
    ) == [(300, 0, None, None)]


def test_campaign_on_two_platforms_is_not_double_counted_in_totals(spark):
    marts = build_test_marts(
        spark, [WEB_ROW], [AD_ROW, AD_ROW | {"platform": "social"}], listed=(WEB, ADS)
    )

    assert collect_sorted_rows(marts[RECONCILIATION], "ga4_purchases") == [(20,), (20,)]
    assert collect_sorted_rows(
        marts[SCORECARD], "spend", "ga4_sessions", "cost_per_booking"
    ) == [(600, 80, None)]
    assert collect_sorted_rows(marts[FUNNEL]) == []


def test_day_with_only_bookings_has_null_ratios(spark):
    funnel_df = build_test_marts(spark, bookings=[BOOKING_ROW])[FUNNEL]
    assert collect_sorted_rows(funnel_df) == [
        ("c", DAY, 0, 0, 7, 6, 1, 500, None, None)
    ]


def test_empty_configured_source_yields_null_scorecard_window(spark):
    assert collect_sorted_rows(
        build_test_marts(spark, [WEB_ROW], [AD_ROW])[SCORECARD]
    ) == [("c", 28, *[None] * 11, 0)]


def test_date_shift_moves_latest_source_date_to_yesterday(spark):
    booking_rows = [BOOKING_ROW | {"source_date": DAY + timedelta(days=1)}]
    scorecard_df = build_test_marts(
        spark, [WEB_ROW], [AD_ROW], booking_rows, date_shift=True
    )[SCORECARD]
    actual = collect_sorted_rows(
        scorecard_df, "window_end", "spend", "reconciliation_flag_count"
    )
    assert actual == [(date(2023, 12, 30), 300, 1)]


@pytest.mark.parametrize("listed", [(WEB,), (ADS, BOOKINGS), ()])
def test_marts_require_both_web_and_ad_sources(spark, listed):
    assert build_test_marts(spark, [WEB_ROW], [AD_ROW], [BOOKING_ROW], listed)[
        PERFORMANCE
    ].isEmpty()


def test_classify_discrepancy(spark):
    counts_df = spark.sql(
        """SELECT 'c' AS client_id, * FROM VALUES (0, 0), (0, 3), (10, 11), (10, 8), (5, NULL)
           AS counts(ga4_purchases, platform_conversions)"""
    )
    classified_df = classify_discrepancy(
        counts_df, make_input_df(spark, "deployments", {})
    )
    assert collect_sorted_rows(classified_df.drop("client_id")) == [
        (0, 0, 0, 0, "zero_baseline", False),
        (0, 3, 3, None, "zero_baseline", True),
        (5, None, None, None, "normal", None),
        (10, 8, 2, -20, "normal", True),
        (10, 11, 1, 10, "normal", False),
    ]
