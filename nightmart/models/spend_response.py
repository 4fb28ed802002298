"""Log-log regression of platform-reported conversions on daily spend."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from nightmart.functions.measures import nullable_sums
from nightmart.functions.money import to_money_decimal

MIN_DAYS = 3


def fit(ads: DataFrame) -> DataFrame:
    """Fit a least-squares regression of ln(1 + conversions) on ln(spend) per client and platform.

    The slope is the elasticity. Constant series are detected from the exact sums, so that
    floating-point noise is never fitted.
    """
    daily_totals = (
        ads.filter("platform IS NOT NULL AND source_date IS NOT NULL")
        .groupBy("client_id", "platform", "source_date")
        .agg(
            *nullable_sums(
                spend=to_money_decimal("spend"),
                conversions="platform_reported_conversions",
            )
        )
        .filter("spend > 0 AND conversions >= 0")
        .selectExpr("*", "ln(spend) AS x", "ln(1D + conversions) AS y")
    )
    regression_stats = daily_totals.groupBy("client_id", "platform").agg(
        expr("count(*) AS days"),
        expr(f"count(*) >= {MIN_DAYS} AND min(spend) < max(spend) AS can_fit"),
        expr("min(conversions) < max(conversions) AS responds"),
        expr("regr_slope(y, x) AS slope"),
        expr("regr_intercept(y, x) AS crossing"),
        expr("regr_r2(y, x) AS explained"),
        expr("max(y) AS level"),
    )
    return regression_stats.selectExpr(
        "client_id",
        "platform",
        "days",
        "if(can_fit, if(responds, slope, 0), NULL) AS elasticity",
        "if(can_fit, if(responds, crossing, level), NULL) AS intercept",
        "if(can_fit AND responds, explained, NULL) AS r_squared",
    )
