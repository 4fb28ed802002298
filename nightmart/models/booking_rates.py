"""Daily booking forecasts: a smoothed per-client level times a shared weekday seasonality profile."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, lit

from nightmart.functions.dates import iso_weekday
from nightmart.functions.measures import sums_or_zero
from nightmart.marts.calendar import CLIENT_KEY
from nightmart.marts.days import SOURCE_DAY_KEY
from nightmart.operators.combine import aggregate_on_spine, zero_fill
from nightmart.operators.joins import add_group_aggregates

# Exponential decay with a half-life of one week.
DAILY_DECAY = 0.5 ** (1 / 7)
# Prior strength, in full-weight days, shrinking a client's weekday rate toward the shared profile.
PROFILE_PRIOR_DAYS = 8.0
# Prior strength, in bookings per weekday, shrinking the shared profile toward a flat one.
FLAT_PROFILE_PRIOR_BOOKINGS = 50.0

# Decimal sums are order-independent, which keeps refits deterministic.
_DETERMINISTIC_DECIMAL = "DECIMAL(28, 9)"


def aggregate_daily_bookings(bookings: DataFrame) -> DataFrame:
    """Sum appointments into `booked` per client and day."""
    dated_bookings = bookings.filter("source_date IS NOT NULL")
    return dated_bookings.groupBy(SOURCE_DAY_KEY).agg(
        *sums_or_zero(booked="appointments_booked")
    )


def fit(daily_bookings: DataFrame, cutoff_date: date) -> DataFrame:
    """Estimate expected bookings (`rate`) per client and weekday from data through `cutoff_date`.

    A client with no bookings in the final week is treated as closed.
    """
    client_window = Window.partitionBy(CLIENT_KEY).orderBy("lag").rowsBetween(-6, 6)
    total_booked = F.sum("booked").over(client_window)
    weekday_totals = _compute_decayed_weekday_totals(
        daily_bookings, cutoff_date
    ).withColumn(
        "if_flat",
        (total_booked * col("days") / F.sum("days").over(client_window)).cast(
            _DETERMINISTIC_DECIMAL
        ),
    )
    observed_sql, expected_sql = (
        f"double(greatest(sum({name}), 0) + {FLAT_PROFILE_PRIOR_BOOKINGS})"
        for name in ("booked", "if_flat")
    )
    rate_sql = f"(booked + {PROFILE_PRIOR_DAYS} * level * profile) / (days + {PROFILE_PRIOR_DAYS})"
    return (
        add_group_aggregates(
            weekday_totals, ["lag"], expr(f"{observed_sql} / {expected_sql} AS profile")
        )
        .withColumn(
            "level", total_booked / F.sum(expr("days * profile")).over(client_window)
        )
        .selectExpr(
            "client_id",
            f"weekday(date_sub(DATE '{cutoff_date}', lag)) + 1 AS weekday",
            f"if(is_open, greatest({rate_sql}, 0), 0) AS rate",
        )
    )


def forecast(model: DataFrame, cutoff_date: date, horizon: int) -> DataFrame:
    """Forecast median bookings for the `horizon` days after `cutoff_date`, assuming Poisson counts."""
    forecast_dates_sql = (
        f"sequence(DATE '{cutoff_date}' + 1, DATE '{cutoff_date}' + {horizon})"
    )
    return (
        model.selectExpr("*", f"explode({forecast_dates_sql}) AS forecast_date")
        .filter(iso_weekday("forecast_date") == col("weekday"))
        .selectExpr(
            "client_id", "forecast_date", "double(floor(rate + 1 / 3)) AS forecast"
        )
    )


def backtest(
    model: DataFrame, daily_bookings: DataFrame, cutoff_date: date, horizon: int
) -> DataFrame:
    """Return `forecast`, `actual` and a seasonal naive `baseline` repeating the last training week."""
    holdout = daily_bookings.filter(col("source_date") > cutoff_date)
    last_week = daily_bookings.filter(
        col("source_date").between(cutoff_date - timedelta(days=6), cutoff_date)
    )
    baseline_dates_sql = (
        f"sequence(source_date + 7, source_date + {horizon + 6}, INTERVAL 7 DAYS)"
    )
    series_dfs = [
        holdout.selectExpr(
            *CLIENT_KEY, "source_date AS forecast_date", "booked AS actual"
        ),
        last_week.selectExpr(
            *CLIENT_KEY,
            f"explode({baseline_dates_sql}) AS forecast_date",
            "booked AS baseline",
        ),
        forecast(model, cutoff_date, horizon),
    ]
    aligned = aggregate_on_spine(series_dfs, [*CLIENT_KEY, "forecast_date"])
    return zero_fill(aligned.filter("forecast IS NOT NULL"), ["actual", "baseline"])


def compute_mean_absolute_errors(backtest_df: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the forecast and of the baseline."""
    return backtest_df.agg(
        expr("avg(abs(forecast - actual)) AS forecast_error"),
        expr("avg(abs(baseline - actual)) AS baseline_error"),
    )


def _compute_decayed_weekday_totals(
    daily_bookings: DataFrame, cutoff_date: date
) -> DataFrame:
    """Compute exponentially weighted booking and day counts per client and weekday.

    A weekday is identified by its `lag` in days before `cutoff_date`. Missing dates after a
    client's first date count as zero bookings. No rows are generated for them, because the weights
    form a geometric series with a closed-form sum.
    """
    weighted_bookings_sql = (
        f"CAST(booked * pow({DAILY_DECAY}D, age) AS {_DETERMINISTIC_DECIMAL})"
    )
    sums_by_lag_sql = ", ".join(
        f"sum(if(age % 7 = {lag}, {weighted_bookings_sql}, 0))" for lag in range(7)
    )
    weekly_decay = f"{DAILY_DECAY**7}D"
    weighted_weeks_sql = (
        f"(1 - pow({weekly_decay}, (span - lag + 7) div 7)) / (1 - {weekly_decay})"
    )
    return (
        daily_bookings.withColumn("age", datediff(lit(cutoff_date), "source_date"))
        .filter("age >= 0")
        .groupBy(CLIENT_KEY)
        .agg(
            expr("max(age) AS span"),
            expr("bool_or(age < 7 AND booked > 0) AS is_open"),
            expr(f"array({sums_by_lag_sql}) AS by_lag"),
        )
        .selectExpr(
            "client_id", "is_open", "span", "posexplode(by_lag) AS (lag, booked)"
        )
        .withColumn("days", expr(f"pow({DAILY_DECAY}D, lag) * {weighted_weeks_sql}"))
    )
