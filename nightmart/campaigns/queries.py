"""Named queries over ad campaigns and their matched web campaigns."""

from pyspark.sql import DataFrame, SparkSession

from nightmart.campaigns import demand, families, leakage, spend
from nightmart.marts.calendar import materialize_calendar
from nightmart.run import DEFAULT_RUN, Run
from nightmart.sources.inputs import InputTables
from nightmart.sources.schemas import ADS, WEB


def top_campaigns(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """Return each client's top web campaigns by purchases."""
    return demand.top_campaigns(InputTables(spark, data_dir)[WEB], k)


def ranked_campaign_days(
    spark: SparkSession, data_dir: str, k: int = 4, offset: int = 2
) -> DataFrame:
    """Return daily demand for each client's campaigns in a rank range (3 to 6 by default)."""
    return demand.get_ranked_campaign_days(InputTables(spark, data_dir)[WEB], k, offset)


def seeded_campaign_pairing(
    spark: SparkSession, data_dir: str, seed: int = 11
) -> DataFrame:
    """Pair each platform's ad campaigns, in seeded random order, with ranked web campaigns."""
    return demand.pair_campaigns_by_seed(*_load_ads_and_web(spark, data_dir), seed)


def channel_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions per client, day and channel, with each channel's share of the daily total."""
    return demand.compute_channel_shares(InputTables(spark, data_dir)[WEB])


def traffic_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return portal traffic with the event log's default labels, so the two can be compared."""
    return demand.aggregate_traffic_by_label(InputTables(spark, data_dir)[WEB])


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return web campaigns with case variants, and the sessions under non-primary spellings."""
    return demand.find_spelling_variants(InputTables(spark, data_dir)[WEB])


def unmatched_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each platform's spend has no matching web traffic, and why."""
    return leakage.summarize_unmatched_spend(*_load_ads_and_web(spark, data_dir))


def web_only_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return web traffic and revenue excluded from the performance mart because no ad matches."""
    return leakage.find_web_only_campaigns(*_load_ads_and_web(spark, data_dir))


def shared_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return web campaigns matched by multiple ads on one day, and the resulting overcount."""
    return leakage.find_shared_match_keys(*_load_ads_and_web(spark, data_dir))


def match_key_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely web campaign for each mistyped match key."""
    return leakage.suggest_match_keys(*_load_ads_and_web(spark, data_dir))


def campaign_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ad campaigns by shared or changed match keys so each purchase is counted once."""
    return families.campaign_families(*_load_ads_and_web(spark, data_dir))


def campaign_scorecard(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Rank each client's ad campaigns by return on ad spend over its reporting window."""
    inputs = InputTables(spark, data_dir)
    return spend.campaign_scorecard(
        inputs[ADS], inputs[WEB], materialize_calendar(inputs, run)
    )


def spend_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up ad spend and results by client, platform and month, up to the portfolio total."""
    return spend.compute_spend_subtotals(InputTables(spark, data_dir)[ADS])


def spend_rounding_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drift in monthly spend from rounding each row to cents, to reconcile invoices."""
    return spend.compute_rounding_drift(InputTables(spark, data_dir)[ADS])


def apportion_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each platform's daily conversions to campaigns as integers, weighted by clicks."""
    return spend.apportion_conversions(InputTables(spark, data_dir)[ADS])


def _load_ads_and_web(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    inputs = InputTables(spark, data_dir)
    return inputs[ADS], inputs[WEB]
