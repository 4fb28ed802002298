"""Break down each client's sessions and purchases by web campaign and channel."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, desc, expr, lit, when

from nightmart.functions.hashing import stable_hash
from nightmart.functions.labels import (
    DEFAULT_LABELS,
    fill_default_labels,
    match_key,
    web_channel,
)
from nightmart.functions.measures import nullable_sums, sums_or_zero
from nightmart.functions.money import ratio
from nightmart.marts.calendar import CLIENT_KEY
from nightmart.marts.days import SOURCE_DAY_KEY
from nightmart.operators.joins import join_on, add_group_aggregates
from nightmart.operators.ordering import row_number, scan
from nightmart.operators.ranking import top_k_per_group
from nightmart.session import run_in_parallel
from nightmart.sources.scratch import materialize

_CAMPAIGN_KEY = ["client_id", "campaign"]


def aggregate_campaign_totals(web: DataFrame) -> DataFrame:
    """Sum purchases and sessions over all dates per non-null, case-sensitive campaign name."""
    campaign_traffic = web.filter("campaign IS NOT NULL")
    return campaign_traffic.groupBy(*_CAMPAIGN_KEY).agg(
        *sums_or_zero("purchases", "sessions")
    )


def top_campaigns(web: DataFrame, k: int) -> DataFrame:
    """Return each client's top `k` campaigns by purchases, breaking ties by name."""
    ranked = top_k_per_group(
        aggregate_campaign_totals(web),
        CLIENT_KEY,
        [desc("purchases"), "campaign"],
        k,
        "campaign_rank",
    )
    return ranked.select(
        "client_id", "campaign_rank", "campaign", "purchases", "sessions"
    )


def get_ranked_campaign_days(web: DataFrame, k: int, offset: int) -> DataFrame:
    """Return daily purchases and sessions for the `k` campaigns after each client's top `offset`.

    Clients with fewer than `k + offset` campaigns fall back to their top `k`.
    """
    ranked = top_campaigns(web, k + offset)
    has_enough_campaigns = count("*").over(Window.partitionBy(CLIENT_KEY)) == k + offset
    selected_campaigns = (
        ranked.withColumn("skipped", when(has_enough_campaigns, offset).otherwise(0))
        .filter(f"campaign_rank - skipped BETWEEN 1 AND {k}")
        .select(*_CAMPAIGN_KEY, "campaign_rank")
    )
    daily_totals = web.groupBy(*_CAMPAIGN_KEY, "source_date").agg(
        *sums_or_zero("purchases", "sessions")
    )
    return daily_totals.join(selected_campaigns, _CAMPAIGN_KEY).select(
        *_CAMPAIGN_KEY, "source_date", "campaign_rank", "purchases", "sessions"
    )


def pair_campaigns_by_seed(ads: DataFrame, web: DataFrame, seed: int) -> DataFrame:
    """Order each platform's ad campaigns by seeded hash and pair them with ranked web campaigns."""
    platform_key = ["client_id", "platform"]

    def shuffle_ad_campaigns() -> DataFrame:
        ad_campaigns = materialize(
            ads.select(*platform_key, "campaign_name").dropna().distinct()
        )
        hashed = ad_campaigns.withColumn(
            "hash_value",
            stable_hash(seed, "platform", "campaign_name", lit("display-name")),
        )
        return scan(
            hashed, platform_key, ["hash_value", "campaign_name"], position=row_number()
        )

    def rank_web_campaigns() -> DataFrame:
        web_campaigns = materialize(
            aggregate_campaign_totals(web).selectExpr(
                *_CAMPAIGN_KEY, "-purchases AS shortfall"
            )
        )
        ranked = scan(
            web_campaigns, CLIENT_KEY, ["shortfall", "campaign"], position=row_number()
        )
        return ranked.selectExpr("client_id", "position", "campaign AS web_campaign")

    return join_on(
        *run_in_parallel(ads.sparkSession, shuffle_ad_campaigns, rank_web_campaigns),
        ["client_id", "position"],
    )


def aggregate_daily_channel_sessions(web: DataFrame) -> DataFrame:
    """Sum sessions per client, day and `source / medium` channel."""
    return web.groupBy(*SOURCE_DAY_KEY, web_channel()).agg(*sums_or_zero("sessions"))


def compute_channel_shares(web: DataFrame) -> DataFrame:
    """Return daily sessions per channel, with the day's total and the channel's share of it."""
    with_day_totals = add_group_aggregates(
        aggregate_daily_channel_sessions(web),
        SOURCE_DAY_KEY,
        *nullable_sums(day_sessions="sessions"),
    )
    return with_day_totals.withColumn("share", ratio("sessions", "day_sessions"))


def aggregate_traffic_by_label(web: DataFrame) -> DataFrame:
    """Sum traffic per source, medium and campaign, using the event log's default labels."""
    labelled = fill_default_labels(web, DEFAULT_LABELS)
    return labelled.groupBy("client_id", *DEFAULT_LABELS).agg(
        *sums_or_zero("sessions", "purchases")
    )


def find_spelling_variants(web: DataFrame) -> DataFrame:
    """Find campaign names that differ only by case. Matching merges them, but rankings do not."""
    return (
        aggregate_campaign_totals(web)
        .groupBy("client_id", match_key("campaign"))
        .agg(
            expr("count(*) AS spellings"),
            expr("min(struct(-sessions, campaign)).campaign AS usual_spelling"),
            expr("bool_or(campaign = upper(campaign)) AS seen_in_capitals"),
            expr(
                "try_subtract(try_sum(sessions), max(sessions)) AS sessions_elsewhere"
            ),
        )
        .filter("spellings > 1")
    )
