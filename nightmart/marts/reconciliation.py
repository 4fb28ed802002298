"""Reconciliation mart: platform-reported conversions compared with matched web purchases."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from nightmart.functions.measures import nullable_sums
from nightmart.functions.money import rounded_ratio
from nightmart.marts.calendar import CLIENT_KEY, shift_dates
from nightmart.marts.performance import AD_DAY_KEYS, group_by_match_key, match_campaigns
from nightmart.operators.combine import zero_fill
from nightmart.operators.joins import join_on
from nightmart.sources.schemas import conform_to_schema

DEFAULT_THRESHOLD_PCT = 10
PLATFORM_DAY_KEYS = ["client_id", "date", "platform"]

RECONCILIATION_SCHEMA = """client_id STRING, date DATE, platform STRING, ga4_purchases BIGINT,
    platform_conversions BIGINT, absolute_discrepancy BIGINT, discrepancy_pct DOUBLE,
    baseline_status STRING, is_flagged BOOLEAN"""


def compute_matched_counts(
    ads: DataFrame, web: DataFrame, shifts: DataFrame | None = None
) -> DataFrame:
    """Compute only the conversion and purchase counts of the performance mart."""
    conversions = ads.groupBy(*AD_DAY_KEYS).agg(
        *nullable_sums(platform_conversions="platform_reported_conversions")
    )
    purchases = group_by_match_key(web.filter("purchases != 0")).agg(
        *nullable_sums(ga4_purchases="purchases")
    )
    return shift_dates(
        zero_fill(match_campaigns(conversions, purchases), ["ga4_purchases"]), shifts
    )


def aggregate_platform_daily(performance: DataFrame) -> DataFrame:
    """Sum conversions and purchases per platform and day. Ads sharing a join key double-count purchases."""
    return performance.groupBy(*PLATFORM_DAY_KEYS).agg(
        *nullable_sums("ga4_purchases", "platform_conversions")
    )


def classify_discrepancy(counts: DataFrame, deployments: DataFrame) -> DataFrame:
    """Compare `platform_conversions` with `ga4_purchases` using each client's threshold.

    A row with purchases is flagged if its absolute rounded percentage exceeds the threshold.
    With zero purchases the percentage is undefined, so any reported conversion flags the row.
    """
    diff_sql = "try_subtract(platform_conversions, ga4_purchases)"
    threshold_sql = f"coalesce(reconciliation_threshold_pct, {DEFAULT_THRESHOLD_PCT})"
    thresholds = deployments.select(*CLIENT_KEY, "reconciliation_threshold_pct")
    discrepancy_pct = when(expr(f"{diff_sql} = 0"), 0.0).otherwise(
        rounded_ratio(f"100.0 * {diff_sql}", "ga4_purchases", 2)
    )
    return (
        join_on(counts, thresholds, CLIENT_KEY)
        .withColumn("discrepancy_pct", discrepancy_pct)
        .selectExpr(
            *counts.columns,
            f"try_multiply({diff_sql}, if({diff_sql} < 0, -1, 1)) AS absolute_discrepancy",
            "discrepancy_pct",
            "if(ga4_purchases = 0, 'zero_baseline', 'normal') AS baseline_status",
            f"if(ga4_purchases = 0, {diff_sql} > 0, abs(discrepancy_pct) > {threshold_sql}) AS is_flagged",
        )
    )


def reconcile(performance: DataFrame, deployments: DataFrame) -> DataFrame:
    """Build the mart from the performance mart or `compute_matched_counts`, reusing their join."""
    classified = classify_discrepancy(
        aggregate_platform_daily(performance), deployments
    )
    return conform_to_schema(classified, RECONCILIATION_SCHEMA)
