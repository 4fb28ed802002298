"""Test that models beat baselines on held-out data, recover simulated effects and avoid leakage."""

import math
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from nightmart.models import propensity, queries
from nightmart.models.media_mix import media_mix
from nightmart.run import DEFAULT_RUN
from nightmart.sources.schemas import ADS, BOOKINGS
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_input_df,
    collect_sorted_rows,
    run_sql,
    write_inputs,
)

DAYS = [DEFAULT_RUN.first_day + timedelta(days=offset) for offset in range(92)]


def copy_inputs_replacing_table(
    source_dir: Path, target_dir: Path, table_name: str, sql: str
) -> str:
    """Run `sql` on `source_dir`, write the result as `table_name`, and return `target_dir`."""
    pq.write_table(run_sql(sql, source_dir), target_dir / f"{table_name}.parquet")
    return str(target_dir)


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_forecast_beats_seasonal_naive_baseline_without_lookahead(
    spark, folders, tmp_path
):
    result = queries.booking_forecast(spark, str(folders["sample"])).toArrow()
    pdf = result.to_pandas()
    assert (pdf.forecast - pdf.actual).abs().mean() < (
        pdf.baseline - pdf.actual
    ).abs().mean()

    history_sql = "FROM booking_system WHERE source_date <= '2021-01-17'"
    history_only_df = queries.booking_forecast(
        spark,
        copy_inputs_replacing_table(folders["sample"], tmp_path, BOOKINGS, history_sql),
    )
    assert collect_sorted_rows(history_only_df.drop("actual")) == collect_sorted_rows(
        result.drop_columns("actual")
    )


def test_forecast_covers_every_known_client_and_day(spark, folders):
    result = queries.booking_forecast(spark, str(folders["awkward"])).toArrow()
    assert_matches_sql(
        result.drop_columns("forecast"), "forecast_days", folders["awkward"]
    )
    assert all(0 <= value < math.inf for value in result["forecast"].to_pylist())


def test_no_show_model_beats_service_rate_baseline_without_label_leakage(
    spark, folders, tmp_path
):
    result = queries.no_show_model(spark, str(folders["sample"])).toArrow()
    pdf = result.to_pandas()

    def log_loss(rate: pd.Series) -> float:
        attended = pdf.appointments_booked - pdf.no_shows
        return -(pdf.no_shows * np.log(rate) + attended * np.log(1 - rate)).sum()

    assert log_loss(pdf.predicted_rate) < log_loss(pdf.baseline_rate)

    flip_labels_sql = """SELECT * REPLACE (
        if(source_date < '2021-01-04', no_shows, appointments_booked - no_shows) AS no_shows)
        FROM booking_system"""
    flipped_df = queries.no_show_model(
        spark,
        copy_inputs_replacing_table(
            folders["sample"], tmp_path, BOOKINGS, flip_labels_sql
        ),
    )
    assert_same_rows(flipped_df.drop("no_shows"), result.drop_columns("no_shows"))


def test_no_show_model_scores_every_appointment_group(spark, folders):
    result = queries.no_show_model(spark, str(folders["awkward"])).toArrow()
    without_predictions = result.drop_columns("predicted_rate")
    assert_matches_sql(without_predictions, "scored_appointments", folders["awkward"])
    assert all(0 < rate < 1 for rate in result["predicted_rate"].to_pylist())


def test_propensity_beats_page_view_baseline_without_checkout_leakage(
    spark, folders, tmp_path
):
    result_df = queries.purchase_propensity(spark, str(folders["sample"]))
    pdf = result_df.toPandas()
    auc_by_column = {
        name: area_under_curve(pdf[name], pdf.purchased)
        for name in ("page_views", "score")
    }
    assert auc_by_column["score"] > auc_by_column["page_views"]
    assert_same_rows(propensity.compute_roc_auc(result_df), list(auc_by_column.items()))

    mask_checkout_sql = """SELECT * REPLACE (if(event_timestamp >= TIMESTAMPTZ '2021-01-06 00:00:00+00'
        AND event_name IN ('add_to_cart', 'begin_checkout', 'purchase'), 'other', event_name)
        AS event_name) FROM web_events"""
    input_dir = copy_inputs_replacing_table(
        folders["sample"], tmp_path, "web_events", mask_checkout_sql
    )
    masked_df = queries.purchase_propensity(spark, input_dir)
    assert_same_rows(masked_df.drop("purchased"), result_df.drop("purchased"))


def test_propensity_scores_every_recent_session(spark, folders):
    result = queries.purchase_propensity(spark, str(folders["awkward"])).toArrow()
    assert_matches_sql(
        result.drop_columns("score"), "scored_sessions", folders["awkward"]
    )
    assert all(0 <= score <= 1 for score in result["score"].to_pylist())


def test_learned_limits_have_lower_pinball_loss_than_rule_limits(spark, data_root):
    pdf = queries.learned_spend_limits(spark, str(data_root / "sf0.1")).toPandas()

    def pinball_loss(limit: pd.Series) -> float:
        return np.maximum(
            0.975 * (pdf.spend - limit), 0.025 * (limit - pdf.spend)
        ).sum()

    assert pinball_loss(pdf.learned_limit) < pinball_loss(pdf.rule_limit)
    assert 0.01 < pdf.is_anomaly.mean() < 0.05


def test_spend_limits_use_only_prior_days(spark, folders, tmp_path):
    result_df = queries.learned_spend_limits(spark, str(folders["sample"]))
    rule_limits_df = result_df.drop("learned_limit", "is_anomaly")
    assert_matches_sql(rule_limits_df, "rule_spend_limits", folders["sample"])

    spike_sql = """SELECT * REPLACE (if(source_date >= '2021-01-10', 9, 1) * spend AS spend)
        FROM ad_platform"""
    spiked_df = queries.learned_spend_limits(
        spark, copy_inputs_replacing_table(folders["sample"], tmp_path, ADS, spike_sql)
    )
    date_filter = "source_date <= '2021-01-10'"
    columns = ["client_id", "source_date", "learned_limit"]
    assert collect_sorted_rows(
        spiked_df.where(date_filter), *columns
    ) == collect_sorted_rows(result_df.where(date_filter), *columns)


def test_spend_response_handles_constant_series(spark, tmp_path):
    series = {
        "square root": [(1, 1), (4, 3), (9, 5)],
        "flat conversions": [(1, 6), (2, 6), (3, 6)],
        "flat spend": [(0.1, 1), (0.1, 2), (0.1, 3)],
    }
    ad_rows = [
        {"client_id": "c", "platform": platform, "source_date": day}
        | {"spend": spend, "platform_reported_conversions": conversions}
        for platform, points in series.items()
        for day, (spend, conversions) in zip(DAYS, points)
    ]
    expected = [
        ("c", "square root", 3, 0.5, math.log(2), 1.0),
        ("c", "flat conversions", 3, 0.0, math.log(7), None),
        ("c", "flat spend", 3, None, None, None),
    ]
    input_dir = write_inputs(tmp_path, {ADS: ad_rows})
    assert_same_rows(queries.spend_response_model(spark, str(input_dir)), expected)


def compute_spend_response(
    spend: np.ndarray, carry_over: float, half_saturation: float, max_effect: float
) -> np.ndarray:
    adstock = (
        pd.Series([0, *spend])
        .ewm(alpha=1 - carry_over, adjust=False)
        .mean()
        .to_numpy()[1:]
    )
    return max_effect * adstock / (adstock + half_saturation)


@pytest.mark.parametrize("block_platforms", [32, 6], ids=["one block", "two blocks"])
def test_media_mix_recovers_simulated_curves_including_smallest_platform(
    spark, block_platforms
):
    rng = np.random.default_rng(4)
    budgets = {"smallest": 20, None: 300, "(other)": 400} | dict.fromkeys(
        "abcdefghi", 900
    )
    spend = {
        name: rng.uniform(0, budget, len(DAYS)).round(2)
        for name, budget in budgets.items()
    }
    spend = {
        name: amounts * (rng.random(len(DAYS)) < 0.6) for name, amounts in spend.items()
    }
    true_effects = {
        "smallest": compute_spend_response(spend["smallest"], 0.6, 15, 900),
        None: compute_spend_response(spend[None], 0.1, 100, 400),
    }
    weekend_lift = np.array([300 * (day.weekday() >= 5) for day in DAYS])
    revenue = (
        500 + weekend_lift + sum(true_effects.values()) + rng.normal(0, 5, len(DAYS))
    )
    ad_rows = [
        {"source_date": day, "platform": platform, "spend": amount}
        for platform, amounts in spend.items()
        for day, amount in zip(DAYS, amounts)
    ]
    booking_rows = [
        {"source_date": day, "booking_revenue": amount}
        for day, amount in zip(DAYS, revenue)
    ]

    input_dfs = make_input_df(spark, ADS, *ad_rows), make_input_df(
        spark, BOOKINGS, *booking_rows
    )
    rows = media_mix(*input_dfs, DEFAULT_RUN, block_platforms=block_platforms).collect()
    fit_by_platform = {row.platform: row for row in rows}
    assert {name: row.spend for name, row in fit_by_platform.items()} == pytest.approx(
        {name: amounts.sum() for name, amounts in spend.items()}
    )
    assert (
        fit_by_platform["smallest"].carry_over,
        fit_by_platform[None].carry_over,
    ) == (0.6, 0.1)
    for name, row in fit_by_platform.items():
        expected_revenue = true_effects[name].sum() if name in true_effects else 0
        assert row.attributed_revenue == pytest.approx(
            expected_revenue, rel=0.1, abs=300
        )
        assert row.marginal_return <= row.return_on_spend
        assert row.converged and row.held_out_error < row.baseline_error / 3


def test_media_mix_reports_total_spend_when_revenue_is_sparse_or_missing(spark):
    ad_rows = [
        {"client_id": name, "source_date": day}
        for name in "cd"
        for day in [*DAYS, None]
    ]
    ads_df = make_input_df(spark, ADS, *ad_rows, platform="search", spend=10)
    booking_rows = [
        {"source_date": DAYS[0]},
        {"source_date": DAYS[6]},
        {"client_id": "no ads"},
    ]
    result_df = media_mix(
        ads_df,
        make_input_df(spark, BOOKINGS, *booking_rows, booking_revenue=50),
        DEFAULT_RUN,
    )

    assert collect_sorted_rows(
        result_df, "client_id", "days", "spend", "fitted_spend", "attributed_revenue"
    ) == [
        ("c", 7, 10 * len(DAYS) + 10, 70, 0),
        ("d", 0, 10 * len(DAYS) + 10, 0, None),
    ]


def test_media_mix_caps_date_range_with_outlier_date(spark):
    ads_df = make_input_df(spark, ADS, {"source_date": DAYS[0], "spend": 10})
    booking_rows = ({"source_date": day} for day in (date(1, 1, 1), DAYS[0]))
    result_df = media_mix(
        ads_df,
        make_input_df(spark, BOOKINGS, *booking_rows, booking_revenue=50),
        DEFAULT_RUN,
    )
    assert collect_sorted_rows(result_df, "days", "fitted_spend") == [(367, 10)]


def test_ledger_media_mix_beats_baseline_on_held_out_days(spark, data_root):
    result_df = queries.ledger_media_mix(spark, str(data_root / "sf0.1"))
    errors = set(
        collect_sorted_rows(
            result_df.where("days > 300"), "held_out_error", "baseline_error"
        )
    )

    assert result_df.where("NOT converged").isEmpty()
    assert (
        np.median(
            [model_error / baseline_error for model_error, baseline_error in errors]
        )
        < 0.5
    )
