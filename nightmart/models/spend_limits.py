"""Upper limits for daily spend, adjusted for weekday seasonality and trend.

Spend is first divided by a weekday `factor`. A day's expected level is the client's trailing
one-week median, which tracks trends but is robust to spikes. The limit is that level plus `margin`
times the client's typical day-to-day change. The factors and margin are shared by all clients and
are fitted only on days before the scoring period.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    greatest,
    lit,
    percentile,
    stddev_pop,
)

from nightmart.functions.dates import iso_weekday
from nightmart.functions.measures import sums_or_zero
from nightmart.functions.money import to_money_decimal
from nightmart.marts.calendar import CLIENT_KEY
from nightmart.marts.days import SOURCE_DAY_KEY
from nightmart.operators.joins import join_on
from nightmart.quality.spikes import DEFAULT_DEVIATIONS

QUANTILE = 0.975
RECENT_DAYS = 7
BASELINE_DAYS = 27

# Priors (the estimates when there is no history) and their weights in client-days.
PRIOR_FACTOR, PRIOR_FACTOR_DAYS = 1.0, 5
PRIOR_MARGIN, PRIOR_MARGIN_DAYS = 2.0, 400

_HAS_MIN_HISTORY = f"earlier_days >= {RECENT_DAYS}"


def compute_daily_spend_stats(ads: DataFrame) -> DataFrame:
    """Sum spend exactly per client and day, and add the count, mean and stddev of prior days."""
    dated_ads = ads.filter("source_date IS NOT NULL")
    daily_spend = dated_ads.groupBy(SOURCE_DAY_KEY).agg(
        *sums_or_zero(amount=to_money_decimal("spend"))
    )
    baseline_window = _trailing_window(BASELINE_DAYS)
    return daily_spend.withColumn("spend", col("amount").cast("double")).select(
        *SOURCE_DAY_KEY,
        "spend",
        iso_weekday("source_date").alias("weekday"),
        count("*").over(baseline_window).alias("earlier_days"),
        avg("spend").over(baseline_window).alias("mean"),
        stddev_pop("spend").over(baseline_window).alias("deviation"),
    )


def fit(daily_spend: DataFrame, scoring_start_date: date) -> DataFrame:
    """Fit the model: exactly one row per weekday, with its `factor` and the shared `margin`."""
    history = daily_spend.filter(col("source_date") < scoring_start_date)
    factor_expr = _smoothed_quantile(
        "spend / mean", (0.2, 5), 0.5, PRIOR_FACTOR, PRIOR_FACTOR_DAYS
    )
    fitted_factors = (
        history.filter(f"{_HAS_MIN_HISTORY} AND mean > 0")
        .groupBy("weekday")
        .agg(factor_expr)
    )
    factors = dict.fromkeys(range(1, 8), PRIOR_FACTOR) | dict(fitted_factors.collect())
    values_sql = ", ".join(
        f"({weekday}, {factor}D)" for weekday, factor in factors.items()
    )
    weekday_factors = daily_spend.sparkSession.sql(
        f"VALUES {values_sql} AS weekdays(weekday, factor)"
    )

    margin_expr = _smoothed_quantile(
        "(adjusted - level) / scale",
        (-20, 20),
        QUANTILE,
        PRIOR_MARGIN,
        PRIOR_MARGIN_DAYS,
    )
    margin = (
        _estimate_level_and_scale(history, weekday_factors)
        .filter("scale > 0")
        .agg(margin_expr)
        .first()[0]
    )
    return weekday_factors.withColumn("margin", lit(margin))


def predict_spend_limits(
    model: DataFrame, daily_spend: DataFrame, scoring_start_date: date
) -> DataFrame:
    """Return the learned and rule-based limits for days with at least a week of history."""
    return (
        _estimate_level_and_scale(daily_spend, model)
        .filter(col("source_date") >= scoring_start_date)
        .selectExpr(
            *SOURCE_DAY_KEY,
            "spend",
            f"mean + {DEFAULT_DEVIATIONS} * deviation AS rule_limit",
            "factor * (level + margin * scale) AS learned_limit",
            "spend > learned_limit AS is_anomaly",
        )
    )


def compute_pinball_losses(limits: DataFrame) -> DataFrame:
    """Compute the total pinball (quantile) loss of the learned and rule-based limits."""

    def pinball_loss(limit_col: str) -> Column:
        residual = col("spend") - col(limit_col)
        return F.sum(greatest(QUANTILE * residual, (QUANTILE - 1) * residual))

    return limits.agg(
        pinball_loss("learned_limit").alias("learned_loss"),
        pinball_loss("rule_limit").alias("rule_loss"),
    )


def _estimate_level_and_scale(
    daily_spend: DataFrame, weekday_factors: DataFrame
) -> DataFrame:
    """Add weekday-`adjusted` spend, its `level` and noise `scale`; keep days with enough history.

    The scale includes 10% of the level, so clients with very stable spend still have headroom.
    """
    adjusted = col("adjusted")
    abs_change = F.abs(adjusted - F.max(adjusted).over(_trailing_window(1)))
    return (
        join_on(daily_spend, weekday_factors, ["weekday"], "inner")
        .withColumn("adjusted", expr("spend / factor"))
        .withColumns(
            {
                "move": abs_change,
                "level": percentile(adjusted, 0.5).over(_trailing_window(RECENT_DAYS)),
            }
        )
        .withColumn(
            "scale",
            avg("move").over(_trailing_window(BASELINE_DAYS)) + F.abs("level") / 10,
        )
        .filter(_HAS_MIN_HISTORY)
    )


def _smoothed_quantile(
    value_sql: str,
    bounds: tuple[float, float],
    quantile: float,
    prior: float,
    prior_days: int,
) -> Column:
    """Return a quantile of a SQL expression, shrunk towards a prior when there are few days.

    Values are first clipped to `bounds` and rounded to two decimals, so the percentile is exact
    and deterministic while using bounded memory.
    """
    quantized_sql = f"round(least(greatest({value_sql}, {bounds[0]}), {bounds[1]}), 2)"
    weighted_quantile_sql = (
        f"coalesce(count(*) * percentile({quantized_sql}, {quantile}), 0)"
    )
    return expr(
        f"({weighted_quantile_sql} + {prior_days * prior}) / (count(*) + {prior_days})"
    )


def _trailing_window(days: int) -> WindowSpec:
    return Window.partitionBy(CLIENT_KEY).orderBy("source_date").rowsBetween(-days, -1)
