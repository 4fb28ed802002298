"""Skew-tolerant joins that are null-safe by default.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle
and no later step relies on the join's partitioning. A plain join next to an aggregation on the
same key fails both conditions and sends the whole hot key to one task. A null-safe join is
partitioned on derived expressions, which no aggregation shares, so AQE can still split it.

A side is broadcast only if Spark measures it as small or `broadcast_if_small` has checked its
row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

MAX_BROADCAST_ROWS_SETTING = "spark.nightmart.maxBroadcastRows"
# For narrow rows (a few numbers or short strings), this is a hash table of tens of megabytes.
DEFAULT_MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is within the configured limit.

    Triggers a count, so `df` should be materialized, and the limit assumes narrow rows. Larger
    inputs are returned unchanged for a shuffle join.
    """
    max_rows = df.sparkSession.conf.get(
        MAX_BROADCAST_ROWS_SETTING, str(DEFAULT_MAX_BROADCAST_ROWS)
    )
    return broadcast(df) if df.count() <= int(max_rows) else df


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = True,
) -> DataFrame:
    """Join on key columns with the same names, keeping only the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [f"`{key}` <=> `{alias}`" for key, alias in aliases.items()]
    if not nulls_match:
        # One redundant null-safe condition is enough to let AQE split skewed partitions.
        conditions = [
            f"`{key}` = `{alias}`" for key, alias in aliases.items()
        ] + conditions[:1]
    joined_df = left.join(
        right.withColumnsRenamed(aliases), expr(" AND ".join(conditions)), how
    )
    return joined_df.drop(*aliases.values())


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `left` whose join key exists in `right`."""
    return join_on(left, right.select(*keys).distinct(), keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `left` whose join key does not exist in `right`."""
    return join_on(left, right.select(*keys).distinct(), keys, "left_anti")


def add_group_aggregates(
    df: DataFrame, group_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Join per-group aggregates onto each row, without sending a whole group to one task."""
    return join_on(df, df.groupBy(*group_cols).agg(*aggregates), group_cols)
