"""The paid-media mart: daily spend per ad campaign, joined to the matching web metrics.

When several ads match one web campaign, the join fans out and repeats its full metrics on each.
The mart's `ga4_` columns are therefore non-additive; always compute web totals from raw web rows.
"""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from nightmart.functions.labels import match_key
from nightmart.functions.measures import nullable_sums
from nightmart.functions.money import to_money_decimal
from nightmart.marts.calendar import shift_dates
from nightmart.operators.combine import add_ratio_metrics, zero_fill
from nightmart.operators.joins import join_on
from nightmart.sources.schemas import conform_to_schema

AD_DAY_KEYS = [
    "client_id",
    "source_date",
    "platform",
    "campaign_name",
    "matched_ga4_campaign",
]
MATCH_JOIN_KEYS = ["client_id", "source_date", "match_key"]

DAILY_PERFORMANCE_SCHEMA = """client_id STRING, date DATE, platform STRING, campaign STRING, spend DOUBLE,
    clicks BIGINT, impressions BIGINT, ga4_sessions BIGINT, ga4_purchases BIGINT,
    ga4_revenue DOUBLE, platform_conversions BIGINT, cpa DOUBLE, roas DOUBLE"""

CAMPAIGN_RATIO_SPECS = {
    "cpa": ("spend", "ga4_purchases", 2),
    "roas": ("ga4_revenue", "spend", 4),
}


def aggregate_ad_campaigns(ads: DataFrame) -> DataFrame:
    """Sum ad metrics per day, platform, campaign and unnormalized match key. Nulls group together."""
    return ads.groupBy(*AD_DAY_KEYS).agg(
        *nullable_sums(
            "clicks",
            "impressions",
            spend=to_money_decimal("spend"),
            platform_conversions="platform_reported_conversions",
        )
    )


def aggregate_web_campaigns(web: DataFrame) -> DataFrame:
    """Sum sessions, purchases and revenue per day and `match_key`."""
    return group_by_match_key(web).agg(
        *nullable_sums(
            ga4_sessions="sessions",
            ga4_purchases="purchases",
            ga4_revenue=to_money_decimal("purchase_revenue"),
        )
    )


def group_by_match_key(web: DataFrame) -> GroupedData:
    """Group web rows by client, date and `match_key`, dropping rows with a null date or campaign.

    Campaign names that differ only in case are merged before the join to avoid duplicating spend.
    """
    matchable = web.filter("source_date IS NOT NULL AND campaign IS NOT NULL")
    return matchable.groupBy("client_id", "source_date", match_key("campaign"))


def match_campaigns(ad_totals: DataFrame, web_totals: DataFrame) -> DataFrame:
    """Left join ad totals to web totals by date and match key. Unmatched ads get null web metrics."""
    keyed_ads = ad_totals.select("*", match_key("matched_ga4_campaign"))
    return join_on(keyed_ads, web_totals, MATCH_JOIN_KEYS, nulls_match=False)


def daily_performance(
    ads: DataFrame, web: DataFrame, shifts: DataFrame | None = None
) -> DataFrame:
    """Build the paid-media mart.

    Ratios are computed before rounding and zero-filling, so they are null for unmatched ads.
    """
    matched = match_campaigns(aggregate_ad_campaigns(ads), aggregate_web_campaigns(web))
    with_ratios = add_ratio_metrics(matched, CAMPAIGN_RATIO_SPECS)
    formatted = zero_fill(
        with_ratios, ["ga4_sessions", "ga4_purchases", "ga4_revenue"]
    ).withColumns(
        {
            "campaign": col("campaign_name"),
            "spend": F.round("spend", 2),
            "ga4_revenue": F.round("ga4_revenue", 2),
        }
    )
    return conform_to_schema(shift_dates(formatted, shifts), DAILY_PERFORMANCE_SCHEMA)
