"""Named queries that fit and save a model, score with the saved model and report its metrics."""

import logging
from datetime import timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from nightmart.models import (
    booking_rates,
    media_mix,
    no_shows,
    propensity,
    spend_limits,
    spend_response,
)
from nightmart.run import DEFAULT_RUN, Run
from nightmart.sources.inputs import InputTables
from nightmart.sources.schemas import ADS, BOOKINGS, WEB, conform_to_schema
from nightmart.sources.scratch import materialize
from nightmart.sources.warehouse import Warehouse
from nightmart.web.events import flatten

FORECAST_DAYS = 14
SCORING_PERIOD = timedelta(days=28)

_log = logging.getLogger(__name__)


def spend_response_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the elasticity of reported conversions to daily spend per client and platform."""
    coefficients = spend_response.fit(InputTables(spark, data_dir)[ADS])
    return Warehouse.scratch(spark).store("models/spend_response", coefficients)


def booking_forecast(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Backtest a two-week forecast of each client's daily bookings on the last two weeks."""
    warehouse = Warehouse.scratch(spark)
    train_end_date = run.yesterday - timedelta(days=FORECAST_DAYS)
    daily_bookings = materialize(
        booking_rates.aggregate_daily_bookings(InputTables(spark, data_dir)[BOOKINGS])
    )
    model = warehouse.store(
        "models/booking_rates/rates", booking_rates.fit(daily_bookings, train_end_date)
    )
    backtest_df = booking_rates.backtest(
        model, daily_bookings, train_end_date, FORECAST_DAYS
    )
    _save_and_log_metrics(
        warehouse,
        "booking_rates",
        booking_rates.compute_mean_absolute_errors(backtest_df),
    )
    return backtest_df


def no_show_model(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Predict no-show probability by client, service, channel and weekday for the last 28 days."""
    warehouse = Warehouse.scratch(spark)
    bookings = InputTables(spark, data_dir)[BOOKINGS]
    appointment_counts = materialize(
        no_shows.aggregate_appointments_by_factors(
            bookings, run.run_date - SCORING_PERIOD
        )
    )
    training_df = appointment_counts.filter("is_training")
    model = no_shows.NoShowModel(warehouse)
    model.fit(training_df)
    predictions = no_shows.add_baseline_rate(
        model.predict(appointment_counts.filter("NOT is_training")), training_df
    )
    scored_df = warehouse.store(
        "models/no_shows/scores",
        conform_to_schema(predictions, no_shows.NO_SHOW_SCORES_SCHEMA),
    )
    _save_and_log_metrics(warehouse, "no_shows", no_shows.compute_log_losses(scored_df))
    return scored_df


def purchase_propensity(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Predict the purchase probability of each session in the last 28 days."""
    warehouse = Warehouse.scratch(spark)
    events = flatten(InputTables(spark, data_dir)["web_events"])
    sessions = materialize(
        propensity.build_session_features(events, run.run_date - SCORING_PERIOD)
    )
    model_path = warehouse.path("models/propensity/pipeline")
    propensity.fit(sessions.filter("is_training")).save(model_path)
    predictions = propensity.score(
        PipelineModel.load(model_path), sessions.filter("NOT is_training")
    )
    scored_df = warehouse.store("models/propensity/scores", predictions)
    _save_and_log_metrics(
        warehouse, "propensity", propensity.compute_roc_auc(scored_df)
    )
    return scored_df


def learned_spend_limits(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Return each client's learned daily spend limit alongside the two-sigma rule's limit."""
    warehouse = Warehouse.scratch(spark)
    scoring_start_date = run.run_date - SCORING_PERIOD
    daily_spend = materialize(
        spend_limits.compute_daily_spend_stats(InputTables(spark, data_dir)[ADS])
    )
    model = warehouse.store(
        "models/spend_limits/weekdays",
        spend_limits.fit(daily_spend, scoring_start_date),
    )
    limits = warehouse.store(
        "models/spend_limits/limits",
        spend_limits.predict_spend_limits(model, daily_spend, scoring_start_date),
    )
    _save_and_log_metrics(
        warehouse, "spend_limits", spend_limits.compute_pinball_losses(limits)
    )
    return limits


def media_mix_model(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Estimate incremental booking revenue per ad platform, with carryover and saturation."""
    inputs = InputTables(spark, data_dir)
    unpaid_sessions = media_mix.get_unpaid_sessions(inputs[ADS], inputs[WEB])
    effects = media_mix.media_mix(inputs[ADS], inputs[BOOKINGS], run, unpaid_sessions)
    return Warehouse.scratch(spark).store("models/media_mix", effects)


def ledger_media_mix(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Fit the media mix model on the clients' own spend and revenue ledgers, which span a year."""
    inputs = InputTables(spark, data_dir)
    effects = media_mix.media_mix(
        inputs["spend_history"], inputs["revenue_history"], run
    )
    return Warehouse.scratch(spark).store("models/ledger_media_mix", effects)


def _save_and_log_metrics(
    warehouse: Warehouse, model: str, metrics_df: DataFrame
) -> None:
    """Save a model's evaluation metrics (one or two rows) under its directory and log them."""
    for row in warehouse.store(f"models/{model}/accuracy", metrics_df).collect():
        _log.info("Held-out accuracy of %s: %s", model, row.asDict())
