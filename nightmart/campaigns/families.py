"""Campaign families: connected components of ad campaigns linked by renames or match keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightmart.campaigns.leakage import JOIN_KEY
from nightmart.functions.labels import match_key, null_if_empty
from nightmart.functions.measures import nullable_sums
from nightmart.functions.money import to_money_decimal
from nightmart.operators.combine import aggregate_on_spine, zero_fill
from nightmart.operators.components import find_connected_components
from nightmart.sources.schemas import conform_to_schema
from nightmart.sources.scratch import materialize

FAMILIES_SCHEMA = """client_id STRING, family_key STRING, campaigns BIGINT, match_keys BIGINT,
    spend DOUBLE, purchases BIGINT, revenue DOUBLE"""


def campaign_families(ads: DataFrame, web: DataFrame) -> DataFrame:
    """Sum spend, purchases and revenue per family. Unlike the mart's metrics, these are additive."""
    campaign_key = ["platform", "campaign_name"]
    edges = materialize(
        ads.withColumn("typed_key", null_if_empty("matched_ga4_campaign"))
        .groupBy("client_id", *campaign_key, match_key("typed_key"))
        .agg(*nullable_sums(spend=to_money_decimal("spend")))
    )
    components = find_connected_components(
        edges, "client_id", campaign_key, "match_key"
    )
    campaign_spend = (
        components.groupBy("client_id", *campaign_key)
        .agg(F.max("component").alias("family_key"), *nullable_sums("spend"))
        .filter("family_key IS NOT NULL")
        .selectExpr("client_id", "family_key", "1 AS campaigns", "spend")
    )
    web_totals = web.groupBy("client_id", match_key("campaign")).agg(
        *nullable_sums("purchases", revenue=to_money_decimal("purchase_revenue"))
    )
    match_key_totals = (
        components.filter("match_key IS NOT NULL")
        .select(*JOIN_KEY, "component")
        .distinct()
        .join(web_totals, JOIN_KEY, "left")
        .selectExpr(
            "client_id",
            "component AS family_key",
            "1 AS match_keys",
            "purchases",
            "revenue",
        )
    )
    families = aggregate_on_spine(
        [campaign_spend, match_key_totals], ["client_id", "family_key"]
    )
    return conform_to_schema(
        zero_fill(families, ["spend", "purchases", "revenue"]), FAMILIES_SCHEMA
    )
