"""Helpers that combine DataFrames with a union and one aggregation instead of outer joins."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from nightmart.functions.measures import nullable_sums
from nightmart.functions.money import rounded_ratio


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def aggregate_on_spine(dfs: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Return one row per key in any input, summing all other columns; absent measures are null."""
    unioned_df = stack(dfs)
    measures = [name for name in unioned_df.columns if name not in keys]
    return unioned_df.groupBy(*keys).agg(*nullable_sums(*measures))


def combine_summaries(dfs: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Merge DataFrames that have at most one row per key and share no non-key columns."""
    unioned_df = stack(dfs)
    value_cols = [name for name in unioned_df.columns if name not in keys]
    return unioned_df.groupBy(*keys).agg(
        *(expr(f"first(`{name}`) IGNORE NULLS AS `{name}`") for name in value_cols)
    )


def add_ratio_metrics(
    df: DataFrame, specs: Mapping[str, tuple[str, str, int]]
) -> DataFrame:
    """Add a rounded, zero-safe ratio column for each `name: (numerator, denominator, decimals)`."""
    return df.withColumns({name: rounded_ratio(*spec) for name, spec in specs.items()})


def zero_fill(df: DataFrame, measures: Iterable[str]) -> DataFrame:
    """Replace null measures with 0. Compute ratios first, so a missing operand leaves them null."""
    return df.withColumns({name: expr(f"coalesce(`{name}`, 0)") for name in measures})
