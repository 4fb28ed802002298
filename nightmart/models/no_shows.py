"""No-show probability model with additive effects on the log odds.

Every client and channel has its own effect, so the model grows with the data. It is therefore
fitted with aggregations, stored as tables and applied with joins, never collected into one vector.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from nightmart.functions.dates import iso_weekday
from nightmart.functions.measures import nullable_sums
from nightmart.operators.joins import join_on
from nightmart.sources.warehouse import Table, Warehouse

# Order matters: each factor is fitted to the residuals of the preceding ones.
FACTOR_TYPES = {
    "weekday": "INT",
    "service_category": "STRING",
    "acquisition_channel": "STRING",
    "client_id": "STRING",
}
# Shrink each effect toward zero by adding this many pseudo-observations at the expected rate.
PRIOR_APPOINTMENTS = 50

NO_SHOW_SCORES_SCHEMA = """client_id STRING, service_category STRING, acquisition_channel STRING,
    weekday INT, appointments_booked BIGINT, no_shows BIGINT, baseline_rate DOUBLE,
    predicted_rate DOUBLE"""

_TOTAL_BOOKED_EXPR = "sum(double(appointments_booked))"
_SMOOTHED_RATE_EXPR = f"(coalesce(sum(double(no_shows)), 0) + 1) / (coalesce({_TOTAL_BOOKED_EXPR}, 0) + 2)"
_PREDICTED_RATE_EXPR = "1 / (1 + exp(-greatest(least(log_odds, 20), -20)))"


def aggregate_appointments_by_factors(
    bookings: DataFrame, first_scored_day: date
) -> DataFrame:
    """Aggregate valid booking rows by factor combination and `is_training`."""
    return (
        bookings.filter("source_date IS NOT NULL AND appointments_booked > 0")
        .filter("no_shows BETWEEN 0 AND appointments_booked")
        .withColumn("weekday", iso_weekday("source_date"))
        .groupBy(
            *FACTOR_TYPES, (col("source_date") < first_scored_day).alias("is_training")
        )
        .agg(*nullable_sums("appointments_booked", "no_shows"))
    )


class NoShowModel:
    """A model persisted as an intercept table and one effects table per factor."""

    def __init__(self, warehouse: Warehouse):
        self._intercept = warehouse.table(
            "models/no_shows/intercept", "log_odds DOUBLE"
        )
        self._effects = {
            factor: warehouse.table(
                f"models/no_shows/{factor}", f"{factor} {data_type}, effect DOUBLE"
            )
            for factor, data_type in FACTOR_TYPES.items()
        }

    def fit(self, df: DataFrame) -> None:
        self._intercept.replace(
            df.selectExpr(f"{_logit(_SMOOTHED_RATE_EXPR)} AS log_odds")
        )
        df = self._with_intercept(df)
        for factor, effects_table in self._effects.items():
            effects_table.replace(_fit_effects(df, factor))
            df = _apply_effect(df, factor, effects_table)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `predicted_rate` using the stored tables. Unseen factor levels have zero effect."""
        df = self._with_intercept(df)
        for factor, effects_table in self._effects.items():
            df = _apply_effect(df, factor, effects_table)
        return df.withColumn("predicted_rate", expr(_PREDICTED_RATE_EXPR)).drop(
            "log_odds"
        )

    def _with_intercept(self, df: DataFrame) -> DataFrame:
        return df.withColumn("log_odds", lit(self._intercept.read().first().log_odds))


def add_baseline_rate(df: DataFrame, training_df: DataFrame) -> DataFrame:
    """Add `baseline_rate`: the service category's smoothed rate across all clients' training data."""
    rates = training_df.groupBy("service_category").agg(
        expr(f"{_SMOOTHED_RATE_EXPR} AS baseline_rate")
    )
    return join_on(df, rates, ["service_category"]).fillna(0.5, ["baseline_rate"])


def compute_log_losses(scored_df: DataFrame) -> DataFrame:
    """Compute the mean log loss per appointment for the model and the baseline."""
    loss_template = """-sum(no_shows * ln({0}) + (appointments_booked - no_shows) * ln(1 - {0}))
        / sum(double(appointments_booked))"""
    return scored_df.selectExpr(
        f"{loss_template.format('predicted_rate')} AS model_log_loss",
        f"{loss_template.format('baseline_rate')} AS baseline_log_loss",
    )


def _fit_effects(df: DataFrame, factor: str) -> DataFrame:
    """Compute each level's effect: the log odds ratio of its smoothed rate to the current prediction."""
    level_stats = df.groupBy(factor).agg(
        expr(
            f"sum(appointments_booked * {_PREDICTED_RATE_EXPR}) / {_TOTAL_BOOKED_EXPR} AS expected"
        ),
        expr("sum(double(no_shows)) AS no_shows"),
        expr(f"{_TOTAL_BOOKED_EXPR} AS booked"),
    )
    smoothed_rate_sql = f"(no_shows + {PRIOR_APPOINTMENTS} * expected) / (booked + {PRIOR_APPOINTMENTS})"
    return level_stats.selectExpr(
        factor, f"{_logit(smoothed_rate_sql)} - {_logit('expected')} AS effect"
    )


def _apply_effect(df: DataFrame, factor: str, effects_table: Table) -> DataFrame:
    joined = join_on(df, effects_table.read(), [factor])
    return joined.withColumn("log_odds", expr("log_odds + coalesce(effect, 0)")).drop(
        "effect"
    )


def _logit(rate_sql: str) -> str:
    return f"(ln({rate_sql}) - ln(1 - {rate_sql}))"
