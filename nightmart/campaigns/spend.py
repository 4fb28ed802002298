"""Ad spend and return on spend by campaign, platform and month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    count,
    count_distinct,
    expr,
    lit,
    struct,
    when,
)

from nightmart.functions.dates import truncate_to_month
from nightmart.functions.labels import match_key
from nightmart.functions.measures import nullable_sums, sums_or_zero
from nightmart.functions.money import to_money_decimal, ratio
from nightmart.marts.calendar import (
    CLIENT_KEY,
    filter_unshifted_to_window,
    compute_window_ranges,
)
from nightmart.marts.performance import MATCH_JOIN_KEYS, aggregate_web_campaigns
from nightmart.operators.apportion import RemainderPolicy, apportion
from nightmart.operators.combine import add_ratio_metrics, stack
from nightmart.operators.joins import join_on
from nightmart.operators.ordering import group_sum, has_skewed_group, scan
from nightmart.operators.ranking import compute_value_distribution
from nightmart.sources.schemas import conform_to_schema
from nightmart.sources.scratch import materialize

AD_CAMPAIGN_KEY = ["client_id", "platform", "campaign_name"]

CAMPAIGN_SCORECARD_SCHEMA = """client_id STRING, platform STRING, campaign_name STRING, spend DOUBLE,
    clicks BIGINT, platform_conversions BIGINT, purchases BIGINT, revenue DOUBLE, cpa DOUBLE,
    roas DOUBLE, roas_rank BIGINT"""
SUBTOTALS_SCHEMA = """level STRING, client_id STRING, platform STRING, month DATE, spend DOUBLE,
    clicks BIGINT, impressions BIGINT, platform_conversions BIGINT, campaigns BIGINT,
    cost_per_click DOUBLE, click_rate DOUBLE"""
ROUNDING_DRIFT_SCHEMA = """client_id STRING, platform STRING, month DATE, ad_rows BIGINT,
    exact_spend DOUBLE, half_away_spend DOUBLE, half_even_spend DOUBLE, credits DOUBLE,
    max_drift DOUBLE"""


def campaign_scorecard(
    ads: DataFrame, web: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Aggregate each ad campaign over its client's reporting window and rank by ROAS."""
    date_range = compute_window_ranges(calendar).observed
    daily_ads = (
        date_range.cut(ads, "source_date")
        .groupBy(*AD_CAMPAIGN_KEY, "source_date", match_key("matched_ga4_campaign"))
        .agg(
            *nullable_sums(
                "clicks",
                spend=to_money_decimal("spend"),
                conversions="platform_reported_conversions",
            )
        )
    )
    web_metrics = aggregate_web_campaigns(date_range.cut(web, "source_date"))
    campaign_totals = (
        join_on(
            filter_unshifted_to_window(daily_ads, calendar),
            web_metrics,
            MATCH_JOIN_KEYS,
            nulls_match=False,
        )
        .groupBy(*AD_CAMPAIGN_KEY)
        .agg(
            *sums_or_zero(
                "spend",
                "clicks",
                platform_conversions="conversions",
                purchases="ga4_purchases",
                revenue="ga4_revenue",
            )
        )
    )
    campaign_metrics = materialize(
        add_ratio_metrics(
            campaign_totals,
            {"cpa": ("spend", "purchases", 2), "roas": ("revenue", "spend", 4)},
        )
    )
    ranks = compute_value_distribution(campaign_metrics, CLIENT_KEY, "roas").selectExpr(
        *CLIENT_KEY, "roas", "above + 1 AS roas_rank"
    )
    return conform_to_schema(
        join_on(campaign_metrics, ranks, [*CLIENT_KEY, "roas"]),
        CAMPAIGN_SCORECARD_SCHEMA,
    )


def compute_spend_subtotals(ads: DataFrame) -> DataFrame:
    """Roll up spend and performance metrics by month, platform and client, with a grand total.

    Rows are pre-aggregated by campaign and month before the grouping sets expand them per level.
    """
    measures = ["spend", "clicks", "impressions", "platform_conversions"]
    monthly_totals = ads.groupBy(
        *AD_CAMPAIGN_KEY, truncate_to_month("source_date").alias("month")
    ).agg(
        *nullable_sums(
            "clicks",
            "impressions",
            spend=to_money_decimal("spend"),
            platform_conversions="platform_reported_conversions",
        )
    )
    with_campaign_key = monthly_totals.withColumn(
        "campaign", when(col("campaign_name").isNotNull(), struct(*AD_CAMPAIGN_KEY))
    )
    aggregations = [
        *sums_or_zero(*measures),
        count_distinct("campaign").alias("campaigns"),
    ]
    keys = ["client_id", "platform", "month"]
    level = expr(
        """CASE WHEN grouping(platform) = 1 THEN 'client' WHEN grouping(month) = 1 THEN 'platform'
                ELSE 'month' END AS level"""
    )
    # Aggregate the grand total separately, since a grouping set returns no row for empty input.
    subtotals = stack(
        [
            with_campaign_key.groupingSets([keys, keys[:2], keys[:1]], *keys).agg(
                level, *aggregations
            ),
            with_campaign_key.agg(lit("all").alias("level"), *aggregations),
        ]
    )
    rates = {
        "cost_per_click": ratio("spend", "clicks"),
        "click_rate": ratio("clicks", "impressions"),
    }
    return conform_to_schema(subtotals.withColumns(rates), SUBTOTALS_SCHEMA)


def compute_rounding_drift(ads: DataFrame) -> DataFrame:
    """Compare exact monthly spend with sums of rows rounded to cents (HALF_UP and HALF_EVEN)."""
    monthly_totals = (
        ads.filter("spend IS NOT NULL")
        .withColumn("spend", to_money_decimal("spend"))
        .groupBy(
            "client_id", "platform", truncate_to_month("source_date").alias("month")
        )
        .agg(
            count("*").alias("ad_rows"),
            *nullable_sums(
                exact_spend="spend",
                half_away_spend=F.round("spend", 2),
                half_even_spend=bround("spend", 2),
                credits=expr("greatest(-spend, 0)"),
            ),
        )
    )
    drift = expr(
        "greatest(abs(half_away_spend - exact_spend), abs(half_even_spend - exact_spend))"
    )
    return conform_to_schema(
        monthly_totals.withColumn("max_drift", drift), ROUNDING_DRIFT_SCHEMA
    )


def apportion_conversions(ads: DataFrame) -> DataFrame:
    """Allocate each platform's daily conversions to campaigns as integers, weighted by clicks."""
    group_keys = ["client_id", "source_date", "platform"]
    is_skewed = has_skewed_group(ads, group_keys)
    campaigns = ads.groupBy(*group_keys, "campaign_name").agg(
        *sums_or_zero(conversions="platform_reported_conversions", weight="clicks")
    )
    with_totals = scan(
        campaigns,
        group_keys,
        ["campaign_name"],
        split=is_skewed,
        total=group_sum(col("conversions")),
    )
    weights = with_totals.select(*group_keys, "campaign_name", "total", "weight")
    return apportion(
        weights,
        group_keys,
        "campaign_name",
        RemainderPolicy.LARGEST_FRACTION,
        is_skewed,
    )
