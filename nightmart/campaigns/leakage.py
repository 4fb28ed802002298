"""Diagnose the ad-to-web-campaign join: unmatched spend, unmatched traffic and double counting."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, lit, when

from nightmart.functions.labels import match_key
from nightmart.functions.measures import nullable_sums, sums_or_zero
from nightmart.functions.money import to_money_decimal, ratio
from nightmart.marts.performance import (
    AD_DAY_KEYS,
    MATCH_JOIN_KEYS,
    aggregate_web_campaigns,
)
from nightmart.operators.combine import aggregate_on_spine, zero_fill
from nightmart.operators.joins import join_on
from nightmart.operators.near_matches import fuzzy_join
from nightmart.sources.schemas import conform_to_schema
from nightmart.sources.scratch import materialize

JOIN_KEY = ["client_id", "match_key"]

WEB_ONLY_SCHEMA = """client_id STRING, campaign STRING, days BIGINT, sessions BIGINT, purchases BIGINT,
    revenue DOUBLE, ever_advertised BOOLEAN"""
SHARED_KEYS_SCHEMA = """client_id STRING, source_date DATE, match_key STRING, ads BIGINT, platforms BIGINT,
    web_purchases BIGINT, web_revenue DOUBLE, overcounted_purchases BIGINT,
    overcounted_revenue DOUBLE, baseline_overcount BIGINT"""
SUGGESTIONS_SCHEMA = """client_id STRING, match_key STRING, suggestion STRING, distance INT,
    candidates BIGINT, spend DOUBLE"""


def summarize_unmatched_spend(ads: DataFrame, web: DataFrame) -> DataFrame:
    """Break down each platform's spend by whether it matched web traffic and, if not, why.

    'no_key': the ad has no match key. 'no_traffic': the key has no traffic on that day.
    'unknown_key': the key never appears in web traffic.
    """
    ad_match_key = match_key("matched_ga4_campaign")
    daily_spend = ads.groupBy("client_id", "platform", "source_date", ad_match_key).agg(
        count("*").alias("ad_rows"), *sums_or_zero(spend=to_money_decimal("spend"))
    )
    traffic_days = (
        web.filter("campaign IS NOT NULL")
        .select("client_id", "source_date", match_key("campaign"))
        .distinct()
    )
    spend_by_match_status = (
        daily_spend.join(
            traffic_days.withColumn("that_day", lit(True)), MATCH_JOIN_KEYS, "left"
        )
        .groupBy(*JOIN_KEY, "platform", "that_day")
        .agg(*nullable_sums("ad_rows", "spend"))
    )
    known_keys = traffic_days.groupBy(*JOIN_KEY).agg(
        count("source_date").alias("days_with_traffic")
    )
    reason = expr(
        """CASE WHEN match_key IS NULL THEN 'no_key' WHEN that_day THEN 'matched'
                WHEN days_with_traffic IS NOT NULL THEN 'no_traffic'
                ELSE 'unknown_key' END AS reason"""
    )
    return (
        join_on(spend_by_match_status, known_keys, JOIN_KEY)
        .groupBy("client_id", "platform", reason)
        .agg(*nullable_sums("ad_rows", "spend"))
        .withColumn(
            "all_spend",
            F.sum("spend").over(Window.partitionBy("client_id", "platform")),
        )
        .select(
            "client_id",
            "platform",
            "reason",
            "ad_rows",
            F.round("spend", 2).cast("double").alias("spend"),
            ratio("spend", "all_spend").alias("spend_share"),
        )
    )


def find_web_only_campaigns(ads: DataFrame, web: DataFrame) -> DataFrame:
    """Sum each web campaign's traffic over the days with no matching ad."""
    daily_totals = aggregate_on_spine(
        [
            web.select(
                "client_id",
                "source_date",
                match_key("campaign"),
                lit(1).alias("web_rows"),
                "sessions",
                "purchases",
                to_money_decimal("purchase_revenue").alias("revenue"),
            ),
            ads.filter("matched_ga4_campaign IS NOT NULL").select(
                "client_id",
                "source_date",
                match_key("matched_ga4_campaign"),
                lit(1).alias("ads"),
            ),
        ],
        MATCH_JOIN_KEYS,
    )
    is_unmatched = expr("web_rows IS NOT NULL AND (ads IS NULL OR source_date IS NULL)")
    unmatched_metrics = {
        name: when(is_unmatched, col(name))
        for name in ("sessions", "purchases", "revenue")
    }
    campaign_totals = daily_totals.groupBy(
        "client_id", col("match_key").alias("campaign")
    ).agg(
        bool_or(is_unmatched).alias("has_unclaimed"),
        count(when(is_unmatched, col("source_date"))).alias("days"),
        *sums_or_zero(**unmatched_metrics),
        expr("count(ads) > 0 AS ever_advertised"),
    )
    return conform_to_schema(campaign_totals.filter("has_unclaimed"), WEB_ONLY_SCHEMA)


def find_shared_match_keys(ads: DataFrame, web: DataFrame) -> DataFrame:
    """Find web campaigns matched by multiple ads on one day, and the overcount in mart totals."""
    shared_keys = (
        ads.filter("source_date IS NOT NULL AND matched_ga4_campaign IS NOT NULL")
        .select(AD_DAY_KEYS)
        .distinct()
        .groupBy(
            "client_id", "source_date", match_key("matched_ga4_campaign"), "platform"
        )
        .agg(count("*").alias("ads"))
        .groupBy(*MATCH_JOIN_KEYS)
        .agg(*nullable_sums("ads"), count("*").alias("platforms"))
        .filter("ads > 1")
    )
    overcounts = shared_keys.join(
        aggregate_web_campaigns(web), MATCH_JOIN_KEYS, "left"
    ).selectExpr(
        "*",
        "coalesce(ga4_purchases, 0) AS web_purchases",
        "coalesce(ga4_revenue, 0) AS web_revenue",
        "web_purchases * (ads - 1) AS overcounted_purchases",
        "web_revenue * (ads - 1) AS overcounted_revenue",
        "web_purchases * (ads - platforms) AS baseline_overcount",
    )
    return conform_to_schema(overcounts, SHARED_KEYS_SCHEMA)


def suggest_match_keys(
    ads: DataFrame, web: DataFrame, max_distance: int = 3
) -> DataFrame:
    """Suggest the closest web campaign for each unmatched key, breaking ties by most sessions."""
    key_totals = materialize(
        aggregate_on_spine(
            [
                ads.filter("matched_ga4_campaign != ''").select(
                    "client_id",
                    match_key("matched_ga4_campaign"),
                    to_money_decimal("spend").alias("spend"),
                ),
                web.filter("campaign IS NOT NULL").select(
                    "client_id",
                    match_key("campaign"),
                    expr("coalesce(sessions, 0) AS sessions"),
                ),
            ],
            JOIN_KEY,
        )
    )
    unmatched_keys = key_totals.filter("sessions IS NULL").select(*JOIN_KEY, "spend")
    web_campaigns = key_totals.filter("sessions IS NOT NULL").selectExpr(
        "client_id AS scope", "match_key AS target", "sessions"
    )
    candidates = fuzzy_join(
        unmatched_keys.selectExpr("client_id AS scope", "match_key AS probe"),
        web_campaigns.drop("sessions"),
        max_distance,
    )
    best_matches = (
        join_on(candidates, web_campaigns, ["scope", "target"])
        .groupBy(col("scope").alias("client_id"), col("probe").alias("match_key"))
        .agg(
            expr("min(struct(distance, -sessions, target)) AS best"),
            expr("count(*) AS candidates"),
        )
        .selectExpr(
            *JOIN_KEY, "best.target AS suggestion", "best.distance", "candidates"
        )
    )
    return conform_to_schema(
        zero_fill(
            unmatched_keys.join(best_matches, JOIN_KEY, "left"), ["candidates", "spend"]
        ),
        SUGGESTIONS_SCHEMA,
    )
