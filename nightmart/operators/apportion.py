"""Proportional allocation of an integer total across weighted rows."""

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, floor

from nightmart.operators.ordering import group_sum, has_skewed_group, row_number, scan


class RemainderPolicy(Enum):
    """Priority for the units left after flooring each quota, as an ascending SQL sort key."""

    LARGEST_FRACTION = "floor(_quota) - _quota"
    LARGEST_WEIGHT = "-weight"


def apportion(
    df: DataFrame,
    group_cols: Sequence[str],
    item_col: str,
    remainder_policy: RemainderPolicy,
    split: bool | None = None,
) -> DataFrame:
    """Add `allocated`: each item's integer share of its group's `total`, proportional to `weight`.

    Expects one row per group and item. Negative weights are clamped to 0, ties are broken by
    ascending `item_col`, and a total of 0 or less allocates zeros. If all weights are 0, no item
    gets more than 1. Quotas are doubles computed as total * (weight / weight sum); this order of
    operations determines how near-ties resolve.
    """
    if split is None:
        split = has_skewed_group(df, group_cols)
    clamped_df = df.withColumn("weight", expr("greatest(weight, 0)"))
    with_weight_sums = scan(
        clamped_df,
        group_cols,
        [item_col],
        split=split,
        _weights=group_sum(col("weight")),
    )
    quotas = with_weight_sums.selectExpr(
        "*",
        "coalesce(greatest(total, 0) * try_divide(weight, _weights), 0) AS _quota",
        f"{remainder_policy.value} AS _claim",
    )
    ranked_df = scan(
        quotas,
        group_cols,
        ["_claim", item_col],
        split=split,
        _turn=row_number(),
        _handed_out=group_sum(floor("_quota")),
    )
    return ranked_df.selectExpr(
        *df.columns,
        "floor(_quota) + if(_turn <= total - _handed_out, 1, 0) AS allocated",
    )
