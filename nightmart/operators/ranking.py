"""Top-k selection, ranking with ties and exact percentiles within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from nightmart.operators.ordering import group_sum, running_sum, scan


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based rank in `rank_col`.

    Spark optimizes this pattern into a window group limit before the shuffle, so each task emits
    at most `k` rows per group.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def compute_value_distribution(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's distinct non-null values with their frequency and cumulative counts.

    `ties`, `below` and `above` count the rows with an equal, smaller and greater value;
    `population` is their sum. Values are aggregated before sorting, so ties cannot cause skew.
    """
    value_counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(count("*").alias("ties"))
    )
    ties = col("ties")
    cumulative_counts = scan(
        value_counts,
        group_cols,
        [value_col],
        reached=running_sum(ties),
        population=group_sum(ties),
    )
    return cumulative_counts.selectExpr(
        "* EXCEPT (reached)", "reached - ties AS below", "population - reached AS above"
    )


def value_at_rank(value_col: str, rank_sql: str) -> Column:
    """Aggregate `compute_value_distribution` output to the value at a 1-based ascending rank."""
    return expr(
        f"max({value_col}) FILTER (WHERE {rank_sql} BETWEEN below + 1 AND below + ties)"
    )
