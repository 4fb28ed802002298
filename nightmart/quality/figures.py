"""Input metrics for the quality checks. Each function returns one row per client."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr

from nightmart.functions.labels import trim_whitespace
from nightmart.marts.calendar import (
    CLIENT_KEY,
    CLIENT_DAY_KEY,
    MART_SOURCES,
    PERFORMANCE,
    RECONCILIATION,
    add_window_flag,
)
from nightmart.marts.days import aggregate_daily_mart_spend
from nightmart.marts.store import MartStore
from nightmart.operators.combine import combine_summaries
from nightmart.quality.checks import MART_KEYS, get_check_names
from nightmart.quality.raw_rows import any_null
from nightmart.quality.spikes import spend_spikes
from nightmart.sources.inputs import ClientSettings


def join_check_metrics(
    clients: DataFrame, check_settings: DataFrame, *metric_dfs: DataFrame
) -> DataFrame:
    """Left join `clients` to the given metrics and an `overrides` map keyed by check name."""
    overrides_df = (
        check_settings.filter(expr(f"check_name IN {tuple(get_check_names())}"))
        .withColumn("severity", trim_whitespace("severity"))
        .groupBy(CLIENT_KEY)
        .agg(
            expr(
                """map_from_entries(collect_set(struct(check_name, struct(threshold, severity))))
                   AS overrides"""
            )
        )
    )
    return clients.join(
        combine_summaries([overrides_df, *metric_dfs], CLIENT_KEY), CLIENT_KEY, "left"
    )


def compute_stored_mart_metrics(
    clients: DataFrame, settings: ClientSettings, marts: MartStore
) -> DataFrame:
    """Compute and join the check metrics from stored marts, using the date windows in `clients`."""
    mart_dfs = {mart: marts[mart] for mart in MART_SOURCES}
    return join_check_metrics(
        clients,
        settings.check_settings,
        built_marts(marts),
        *(profile_mart(mart, df) for mart, df in mart_dfs.items()),
        count_spend_spikes(
            aggregate_daily_mart_spend(mart_dfs[PERFORMANCE]), settings, clients
        ),
        count_flagged_rows(mart_dfs[RECONCILIATION], clients),
    )


def built_marts(marts: MartStore) -> DataFrame:
    """Return the names of the marts (at most four) stored for each client."""
    return marts.standing().select(*CLIENT_KEY, "built_marts")


def profile_mart(mart: str, df: DataFrame) -> DataFrame:
    """Compute a mart's row count and, for daily marts, its null-key count and latest date."""
    agg_exprs = [count("*").alias(f"{mart}_rows")]
    if mart in MART_KEYS:
        agg_exprs.append(count_if(any_null(MART_KEYS[mart])).alias(f"{mart}_null_keys"))
        agg_exprs.append(F.max("date").alias(f"{mart}_last_date"))
    return df.groupBy(CLIENT_KEY).agg(*agg_exprs)


def count_spend_spikes(
    daily_spend: DataFrame, settings: ClientSettings, windows: DataFrame
) -> DataFrame:
    """Count spike days. The full history is scored first, so the baseline includes pre-window days."""
    scored_df = spend_spikes(
        daily_spend, "date", settings.deployments, settings.check_settings
    )
    return _count_by_window(scored_df.filter("is_spike"), windows, "spikes")


def count_flagged_rows(reconciliation: DataFrame, windows: DataFrame) -> DataFrame:
    """Count flagged reconciliation rows, both in the window and over the full history."""
    return _count_by_window(reconciliation.filter("is_flagged"), windows, "flags")


def _count_by_window(
    df: DataFrame, windows: DataFrame, metric_prefix: str
) -> DataFrame:
    with_window_flag_df = add_window_flag(
        df.select(CLIENT_DAY_KEY), windows, without_window=True
    )
    return with_window_flag_df.groupBy(CLIENT_KEY).agg(
        count("*").alias(f"{metric_prefix}_in_history"),
        count_if("in_window").alias(f"{metric_prefix}_in_window"),
    )
